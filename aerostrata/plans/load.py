"""Load the star schema in incremental, reset or strict mode.

The same loader supports Parquet and SQL warehouses. It writes dimensions before facts and inserts
only missing keys, so loads are idempotent and an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from aerostrata.frames import checkpoint_with_metrics, passing_tables
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.flatten import cast_csv_rows
from aerostrata.operators.star import (
    build_city_members,
    build_date_members,
    build_time_members,
    with_surrogate_keys,
)
from aerostrata.plans.quarantine import Quarantine
from aerostrata.schemas import MEASURES, MINUTE_KEY
from aerostrata.session import run_in_parallel
from aerostrata.sources.clean_csv import locate_csv, read_csv_text
from aerostrata.sources.warehouse import FACTS, StarTable, Warehouse

log = logging.getLogger(__name__)

MISSING_CSV = -1


class TableLoad(NamedTuple):
    """Row counts for one table: ``offered`` as input (distinct keys for a dimension), ``inserted``, and final ``total``."""

    table_name: str
    offered: int
    inserted: int
    total: int

    @classmethod
    def of(cls, table: StarTable, input_count: int, inserted_count: int) -> TableLoad:
        """Build the metrics for a load into ``table`` that has just completed."""
        return cls(table.layout.name, input_count, inserted_count, table.row_count())


class LoadReport(NamedTuple):
    """Per-table metrics for one load."""

    cities: TableLoad
    dates: TableLoad
    times: TableLoad
    facts: TableLoad


@dataclass(frozen=True)
class Delivery:
    """One version of the clean CSV, cast and validated before anything is written."""

    rows: DataFrame
    valid_count: int
    invalid_count: int

    @classmethod
    def of(cls, raw_rows: DataFrame) -> Delivery:
        """Cast the CSV rows and checkpoint them for reuse by downstream steps."""
        rows, counts = checkpoint_with_metrics(
            cast_csv_rows(raw_rows), "count_if(faults = '')", "count_if(faults <> '')"
        )
        return cls(rows, *counts)

    @classmethod
    def read(cls, spark: SparkSession, csv_path: str) -> Delivery:
        """Read the CSV at ``csv_path`` and cast its rows."""
        with passing_tables(spark):
            return cls.of(read_csv_text(spark, csv_path))

    @property
    def valid(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter("faults = ''").drop("text", "faults")


class MergedMembers(NamedTuple):
    """The input members of a dimension merge with their surrogate keys, and the table's load metrics."""

    members: DataFrame
    load: TableLoad


def merge_members(dimension: StarTable, members: DataFrame) -> MergedMembers:
    """Insert the ``members`` whose key is not yet in the dimension. Existing members are never updated."""
    key_columns = list(dimension.layout.key)
    id_column = dimension.layout.id
    with_ids, (input_count, new_count) = checkpoint_with_metrics(
        members.join(
            dimension.read().select(*key_columns, id_column), key_columns, "left"
        ),
        "count(*)",
        f"count_if({id_column} IS NULL)",
    )
    inserted_count = 0
    if new_count:
        new_members, inserted_count = dimension.insert(
            with_ids.filter(f"{id_column} IS NULL"), new_count
        )
        with_ids = with_ids.filter(f"{id_column} IS NOT NULL").unionByName(new_members)
    return MergedMembers(with_ids, TableLoad.of(dimension, input_count, inserted_count))


class MergedDimensions(NamedTuple):
    """The city, date and time members of a batch after merging them into the warehouse."""

    cities: MergedMembers
    dates: MergedMembers
    times: MergedMembers

    def with_keys(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Add the three surrogate keys to the batch's ``rows``, which should differ in ``salt_columns``."""
        members = (merged.members for merged in self)
        return with_surrogate_keys(
            rows, *members, spread=salt_columns, city_count=self.cities.load.offered
        )

    def date_ids(self) -> list[int]:
        """Return the batch's date ids, the only dates on which it can match existing facts."""
        return [
            date_id for (date_id,) in self.dates.members.select("date_id").collect()
        ]


def merge_dimensions(
    warehouse: Warehouse, rows: DataFrame, order: Sequence[str]
) -> MergedDimensions:
    """Insert the new cities, dates and times in ``rows``. A new city's attributes come from its first row by ``order``."""
    merged = run_in_parallel(
        warehouse.spark,
        lambda: merge_members(warehouse.cities, build_city_members(rows, order)),
        lambda: merge_members(
            warehouse.dates, build_date_members(rows, warehouse.legacy_weekdays)
        ),
        lambda: merge_members(warehouse.times, build_time_members(rows)),
    )
    return MergedDimensions(*merged)


def load_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    count: int,
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> LoadReport:
    """Load ``count`` checkpointed, valid rows, keeping the first row by ``order`` for each key.

    Existing facts are never updated, even by a revision. ``carry`` lists extra columns to pass through to the facts.
    """
    if not count:
        return LoadReport(*(TableLoad.of(table, 0, 0) for table in warehouse.tables))
    dimensions = merge_dimensions(warehouse, rows, order)
    facts = keep_first(dimensions.with_keys(rows, order), FACTS.key, order).select(
        *FACTS.key, *MEASURES, *carry
    )
    inserted_count = warehouse.facts.insert_absent(facts, count, dimensions.date_ids())
    report = LoadReport(
        *(merged.load for merged in dimensions),
        TableLoad.of(warehouse.facts, count, inserted_count),
    )
    log.info("%s", report)
    return report


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    quarantine: Quarantine,
    reset: bool = False,
) -> LoadReport:
    """Quarantine a delivery's invalid rows and load the valid ones.

    ``reset`` truncates the warehouse first so that revisions take effect. It is ignored if the
    delivery has no valid rows.
    """
    if delivery.invalid_count:
        log.warning("%d invalid rows go to the quarantine", delivery.invalid_count)
        quarantine.add_invalid_rows(delivery.rows)
    warehouse.prepare()
    if reset and delivery.valid_count:
        warehouse.reset()
    return load_rows(warehouse, delivery.valid, delivery.valid_count, ["position"])


def load_csv(
    warehouse: Warehouse, csv_path: str, quarantine: Quarantine, reset: bool = False
) -> LoadReport:
    """Load the clean CSV at ``csv_path``. Nothing is loaded if it is missing or empty."""
    return load_delivery(
        warehouse, Delivery.read(warehouse.spark, csv_path), quarantine, reset
    )


def publish_csv(
    warehouse: Warehouse, csv_path: str, quarantine: Quarantine, reset: bool = False
) -> int:
    """Load the clean CSV and return the inserted fact count for schedulers, or -1 if the CSV is missing."""
    if locate_csv(warehouse.spark, csv_path) is None:
        log.error("there is no CSV at %s", csv_path)
        return MISSING_CSV
    return load_csv(warehouse, csv_path, quarantine, reset).facts.inserted


class Conflicts(NamedTuple):
    """Counts of conflicts that would fail a plain insert: invalid rows, duplicate fact keys and existing members."""

    invalid_rows: int = 0
    duplicate_facts: int = 0
    known_cities: int = 0
    known_dates: int = 0
    known_times: int = 0


class LoadRefused(ValueError):
    """Raised when a strict load finds conflicts. No rows are written."""

    def __init__(self, input_count: int, conflicts: Conflicts):
        details = ", ".join(
            f"{count} {name.replace('_', ' ')}"
            for name, count in conflicts._asdict().items()
            if count
        )
        super().__init__(f"refused a delivery of {input_count} rows: {details}")
        self.offered = input_count
        self.conflicts = conflicts


def load_strict(
    warehouse: Warehouse, delivery: Delivery, reset: bool = False
) -> LoadReport:
    """Load a delivery if every row is valid and every key is new, or raise :class:`LoadRefused`.

    With ``reset``, existing keys are not conflicts, and the warehouse is truncated once the delivery passes validation.
    """
    warehouse.prepare()
    keys = warehouse.star().with_keys(
        delivery.valid.select(*MINUTE_KEY).distinct(), "left"
    )
    distinct_count, *existing_counts = keys.agg(
        F.count("*"), *map(count_distinct, ("ville_id", "date_id", "heure_id"))
    ).first()
    conflicts = Conflicts(
        delivery.invalid_count,
        delivery.valid_count - distinct_count,
        *([] if reset else existing_counts),
    )
    if any(conflicts):
        raise LoadRefused(delivery.valid_count + delivery.invalid_count, conflicts)
    if reset and delivery.valid_count:
        warehouse.reset()
    return load_rows(warehouse, delivery.valid, delivery.valid_count, ["position"])
