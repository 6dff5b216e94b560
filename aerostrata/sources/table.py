"""A Parquet table with atomic append, upsert and overwrite.

Plain Parquet has neither transactions nor MERGE, and the jobs need both to be idempotent.
This is a minimal implementation; a deployment with a lakehouse format would use that instead.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, floor, lit, unix_date
from pyspark.sql.types import DateType, StructType

from aerostrata.frames import empty_frame, union_all
from aerostrata.operators.dedup import keep_first
from aerostrata.sources import files
from aerostrata.sources.versions import Version, VersionLog

Days = Collection[date] | Collection[int]

SPAN_DAYS = 32
MAX_VERSIONS = 100

_EPOCH = date(1970, 1, 1)


def _build_in_predicate(column: str, days: Days) -> str:
    """Build a pushdown predicate. Uses SQL text because hundreds of literal columns are slow to build."""
    if isinstance(days, range):
        return f"{column} BETWEEN {days[0]}L AND {days[-1]}L"
    literals = (f"DATE '{day}'" if isinstance(day, date) else f"{day}L" for day in days)
    return f"{column} IN ({', '.join(literals)})"


def _days_to_spans(days: Days) -> Collection[int]:
    if isinstance(days, range):
        return range(days[0] // SPAN_DAYS, days[-1] // SPAN_DAYS + 1)
    return {
        ((day - _EPOCH).days if isinstance(day, date) else day) // SPAN_DAYS
        for day in days
    }


def _parse_span(folder: str) -> int:
    return int(folder.rpartition("span=")[2])


class Table:
    """A table with a declared schema, backed by the :class:`VersionLog` at ``path``.

    ``key`` lists the merge key columns for :meth:`upsert`. ``day`` optionally names a date, day number
    or date id column: files are then partitioned into spans of ``SPAN_DAYS`` and sorted by day,
    so that a job which touches a few days reads only those.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        day: str | None = None,
    ):
        self.spark = spark
        self.versions = VersionLog(spark, path)
        self.schema = schema
        self.key = list(key)
        self.day = day
        self._struct = StructType.fromDDL(schema)
        self._is_dated = bool(day) and self._struct[day].dataType == DateType()

    def read(self, days: Days | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to ``days``. Later writes do not affect it."""
        active_versions = self.versions.live() if days is None or days else []
        dfs = [
            self._linked(version, days)
            for version in active_versions
            if version.kind == "link"
        ]
        if base_versions := [
            version
            for version in active_versions
            if version.kind in ("replace", "append")
        ]:
            dfs.append(self._scan(base_versions, days).to(self._struct))
        if upserts := [
            version for version in active_versions if version.kind == "upsert"
        ]:
            changes_df = self._scan(upserts, days)
            unchanged_dfs = (
                [self._without_keys_of(changes_df, union_all(dfs))] if dfs else []
            )
            latest_df = (
                keep_first(changes_df, self.key, [desc("version")])
                if len(upserts) > 1
                else changes_df
            )
            dfs = [
                *unchanged_dfs,
                latest_df.filter("_removed IS NULL").to(self._struct),
            ]
        return union_all(dfs) if dfs else empty_frame(self.spark, self.schema)

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Append rows without checking for duplicate keys."""
        self._write("append", df.to(self._struct), note)

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, note: dict | None = None
    ) -> None:
        """Insert or update rows by key, and delete the keys in ``removed``. Only the changes are written.

        Keys must be unique across ``df`` and ``removed`` combined.
        """
        changes_df = df.to(self._struct)
        if removed is not None:
            tombstones_df = removed.to(self._struct).withColumn("_removed", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write("upsert", changes_df, note)

    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._write("replace", df.to(self._struct), note)

    def clear(self) -> None:
        """Truncate the table."""
        self.versions.mark("clear")

    def start_from(self, source: str) -> None:
        """Reset this table to a shallow (zero-copy) clone of the Parquet data at ``source``."""
        self.versions.mark("link", {"source": source})

    def compact(self, beyond: int = 1) -> bool:
        """Compact the active versions into well-sized files ordered by key, if there are more than ``beyond``.

        Span partitions that are unchanged since the last compaction or overwrite are not rewritten.
        """
        active = self.versions.live()
        if len(active) <= beyond:
            return False
        days, reused = None, []
        if self.day and active[0].kind == "replace":
            changed_spans = {
                _parse_span(folder)
                for version in active[1:]
                for folder in self._span_folders(version)
            }
            reused = [
                folder
                for folder in self._span_folders(active[0])
                if _parse_span(folder) not in changed_spans
            ]
            day_numbers = [
                span * SPAN_DAYS + offset
                for span in changed_spans
                for offset in range(SPAN_DAYS)
            ]
            days = (
                [_EPOCH + timedelta(day) for day in day_numbers]
                if self._is_dated
                else day_numbers
            )
        range_cols = [name for name in (self.day, *self.key) if name]
        df = (
            self.read(days).repartitionByRange(*range_cols)
            if range_cols
            else self.read().hint("rebalance")
        )
        self.replace(df, self.versions.note() | {"kept": reused})
        return True

    def _span_folders(self, version: Version) -> list[str]:
        names = files.list_names(self.spark, self.versions.folder(version))
        written_folders = [
            f"version={version.number}/{name}"
            for name in names
            if name.startswith("span=")
        ]
        return written_folders + self.versions.kept(version)

    def _without_keys_of(self, changes_df: DataFrame, df: DataFrame) -> DataFrame:
        return df.join(
            changes_df,
            [df[name].eqNullSafe(changes_df[name]) for name in self.key],
            "left_anti",
        )

    def _on_days(self, df: DataFrame, days: Days | None) -> DataFrame:
        return df if days is None else df.filter(_build_in_predicate(self.day, days))

    def _linked(self, version: Version, days: Days | None) -> DataFrame:
        return self._on_days(
            self.spark.read.schema(self.schema).parquet(
                self.versions.note(version)["source"]
            ),
            days,
        )

    def _scan(self, versions: Sequence[Version], days: Days | None) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _removed boolean, version bigint, span bigint"
        )
        reused_paths = [
            f"{self.versions.path}/{folder}"
            for folder in self.versions.kept(versions[0])
        ]
        df = reader.option("basePath", self.versions.path).parquet(
            *map(self.versions.folder, versions), *reused_paths
        )
        return (
            df
            if days is None
            else self._on_days(
                df.filter(_build_in_predicate("span", _days_to_spans(days))), days
            )
        )

    def _write(self, kind: str, df: DataFrame, note: dict | None) -> None:
        writer = df.write
        if self.day:
            day_number = unix_date(self.day) if self._is_dated else col(self.day)
            df_with_span = df.withColumn("span", floor(day_number / SPAN_DAYS))
            writer = df_with_span.sortWithinPartitions(
                "span", self.day, *self.key
            ).write.partitionBy("span")
        with self.versions.write(kind, note) as folder:
            writer.parquet(folder)
