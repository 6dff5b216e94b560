"""Star schema storage: the four table specs and a Parquet-backed warehouse."""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from aerostrata import schemas
from aerostrata.operators.bloom import probable_matches
from aerostrata.operators.joins import fits_broadcast
from aerostrata.operators.numbering import with_sorted_sequence, with_sequence
from aerostrata.operators.star import StarSchema
from aerostrata.sources import catalog, files
from aerostrata.sources.table import Days, Table
from aerostrata.sources.versions import Version


@dataclass(frozen=True)
class TableSpec:
    """Definition of a star schema table: its schema, surrogate ``id`` and natural ``key``."""

    name: str
    schema: str
    id: str
    key: tuple[str, ...]


CITIES = TableSpec("dim_ville", schemas.DIM_CITY_SCHEMA, "ville_id", ("abbr",))
DATES = TableSpec("dim_date", schemas.DIM_DATE_SCHEMA, "date_id", ("date_utc",))
TIMES = TableSpec("dim_heure", schemas.DIM_TIME_SCHEMA, "heure_id", ("heure_utc",))
FACTS = TableSpec(
    "fait_qualite_air",
    schemas.FACTS_SCHEMA,
    "fait_id",
    ("date_id", "ville_id", "heure_id"),
)
TABLE_SPECS = (CITIES, DATES, TIMES, FACTS)


class TableStats(NamedTuple):
    """A table's row count and maximum id (0 when empty)."""

    rows: int
    last_id: int


class HighWaterMark(NamedTuple):
    """Point-in-time state of the fact table: its ``generation`` (changed by every reset), row count and maximum id."""

    generation: int
    rows: int
    last_id: int


class StarTable(Protocol):
    """Storage-independent table interface used by loaders."""

    layout: TableSpec

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def row_count(self) -> int:
        """Return the current row count."""

    def insert(self, df: DataFrame, count: int | None = None) -> tuple[DataFrame, int]:
        """Insert rows with new keys, assigning surrogate ids. Return the rows with ids and the number inserted.

        ``count`` may be provided if ``df`` is already checkpointed.
        """

    def insert_absent(self, df: DataFrame, most: int, days: Days) -> int:
        """Insert the facts whose key is not yet in the table, and return the number inserted.

        ``df`` must have unique keys, date ids in ``days``, and no more than ``most`` rows.
        """


class Warehouse(ABC):
    """The four ``tables`` of a star schema, in ``TABLE_SPECS`` order.

    Jobs track their progress for this warehouse under ``target``, a hash of its ``address``.
    ``legacy_weekdays`` shifts the weekday names of new dates one day back, to match those from the legacy loader.
    """

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        tables: Sequence[StarTable],
        legacy_weekdays: bool = False,
    ):
        self.spark = spark
        self.target = sha256(address.encode()).hexdigest()[:16]
        self.cities, self.dates, self.times, self.facts = self.tables = tables
        self.legacy_weekdays = legacy_weekdays

    def star(self) -> StarSchema:
        """Return the current state. Facts are read first, so a concurrent load cannot produce orphaned facts."""
        return StarSchema(
            self.facts.read(), self.cities.read(), self.dates.read(), self.times.read()
        )

    def snapshot(self) -> StarSchema:
        """Return a snapshot for repeatable reads. Files are immutable, so no copy is needed."""
        return self.star()

    @abstractmethod
    def prepare(self) -> None:
        """Create any objects required before a load."""

    @abstractmethod
    def reset(self) -> None:
        """Truncate all tables, facts first, which also restarts the id sequences."""

    @abstractmethod
    def mark(self) -> HighWaterMark:
        """Return the current high-water mark, which a job can save and later pass to :meth:`has_kept`."""

    @abstractmethod
    def has_kept(self, mark: HighWaterMark) -> bool:
        """Return whether all facts present at ``mark`` still exist, regardless of later inserts."""


class ParquetStarTable(Table):
    """A Parquet-backed star table. Writes record table stats, so loads need not scan for them, and call ``changed``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableSpec,
        changed: Callable[[ParquetStarTable], None],
    ):
        schema, day = (
            (f"{layout.schema}, landing_id bigint", "date_id")
            if layout is FACTS
            else (layout.schema, None)
        )
        super().__init__(spark, f"{folder}/{layout.name}", schema, layout.key, day)
        self.layout = layout
        self._changed = changed
        self._extents: dict[Version, TableStats] = {}

    def extent(self) -> TableStats:
        active_versions = self.versions.live()
        if not active_versions or active_versions[-1].kind == "clear":
            return TableStats(0, 0)
        if active_versions[-1] not in self._extents:
            recorded_stats = self.versions.note(active_versions[-1]).get("extent")
            stats = (
                recorded_stats
                or self.read()
                .agg(F.count("*"), zeroifnull(F.max(self.layout.id)))
                .first()
            )
            self._extents = {active_versions[-1]: TableStats(*stats)}
        return self._extents[active_versions[-1]]

    def row_count(self) -> int:
        return self.extent().rows

    def insert(self, df: DataFrame, count: int | None = None) -> tuple[DataFrame, int]:
        """Insert rows with consecutive ids after the current maximum: dimensions in key order, facts unsorted."""
        stats, layout = self.extent(), self.layout
        if layout is FACTS:
            inserted_df, count = with_sequence(df, layout.id, stats.last_id + 1)
        else:
            inserted_df, count = with_sorted_sequence(
                df, layout.key, layout.id, stats.last_id + 1, count
            )
        if count:
            self.append(
                inserted_df,
                {"extent": TableStats(stats.rows + count, stats.last_id + count)},
            )
        return inserted_df, count

    def insert_absent(self, df: DataFrame, most: int, days: Days) -> int:
        """Insert the rows with new keys, scanning only ``days``.

        If the batch is smaller than the table and existing keys cannot be broadcast, a Bloom filter reduces shuffle.
        """
        join_keys = list(self.layout.key)
        id_column = self.layout.id
        existing_df = self.read(days).select(*join_keys, id_column)
        if most < self.row_count() and not fits_broadcast(existing_df):
            existing_df = probable_matches(existing_df, df, join_keys, most)
        # An outer join runs after a deduplication and reuses its shuffle; an anti join would be pushed below it.
        return self.insert(
            df.join(existing_df, join_keys, "left").filter(f"{id_column} IS NULL")
        )[1]

    def update(self, df: DataFrame) -> None:
        """Update existing rows from ``df``, whose keys and ids must match the stored ones."""
        self.upsert(df, note={"extent": self.extent()})

    def clear(self) -> None:
        super().clear()
        self._changed(self)

    def start_from(self, source: str) -> None:
        super().start_from(source)
        self._changed(self)

    def _write(self, kind: str, df: DataFrame, note: dict | None) -> None:
        super()._write(kind, df, note)
        self._changed(self)


class ParquetWarehouse(Warehouse):
    """A warehouse stored as Parquet in a folder. Facts loaded from a stream also record their source ``landing_id``."""

    def __init__(self, spark: SparkSession, folder: str, legacy_weekdays: bool = False):
        tables = [
            ParquetStarTable(spark, folder, spec, self._publish) for spec in TABLE_SPECS
        ]
        super().__init__(spark, folder.rstrip("/"), tables, legacy_weekdays)
        self._databases = f"{folder}/databases"
        self._resets = f"{folder}/resets"

    def register(self, database: str) -> None:
        """Register the four tables and the view in ``database``, for every session that shares this catalog.

        The database name is persisted, so any job that later changes the warehouse also refreshes all five entries.
        """
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database is named with letters, digits and underscores, unlike {database!r}"
            )
        for table in self.tables:
            self._define(database, table)
        files.create_folder(self.spark, f"{self._databases}/{database.lower()}")

    def prepare(self) -> None:
        """Refresh the registered catalog entries, in case a job stopped just after a write or the catalog is new."""
        self._publish(*self.tables)

    def reset(self) -> None:
        files.create_folder(self.spark, self._resets)
        files.create_text(self.spark, f"{self._resets}/{uuid.uuid4().hex}", "")
        for table in reversed(self.tables):
            table.clear()

    def mark(self) -> HighWaterMark:
        """Return the high-water mark. Its generation counts the marker files that resets write before truncating."""
        return HighWaterMark(
            len(files.list_names(self.spark, self._resets)), *self.facts.extent()
        )

    def has_kept(self, mark: HighWaterMark) -> bool:
        current_mark = self.mark()
        return (
            current_mark.generation == mark.generation
            and current_mark.rows >= mark.rows
        )

    def _publish(self, *tables: ParquetStarTable) -> None:
        for database in files.list_names(self.spark, self._databases):
            for table in tables:
                self._define(database, table)

    def _define(self, database: str, table: ParquetStarTable) -> None:
        spec = table.layout
        query = (
            catalog.rows_query(table, spec.schema)
            if table.row_count()
            else catalog.empty_query(spec.schema)
        )
        catalog.define(
            self.spark, database, spec.name, f"SELECT * EXCEPT (span) FROM ({query})"
        )
        if spec is FACTS:
            for dimension in self.tables[:-1]:
                self._define(database, dimension)
            catalog.define(
                self.spark,
                database,
                schemas.VIEW_NAME,
                catalog.view_query(query, database),
            )
