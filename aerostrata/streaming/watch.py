"""Incrementally maintain a clean table that matches a full rebuild as raw files are added, rewritten, corrupted or deleted.

Rewriting a file retracts its old entries, which restores any duplicates they had superseded. The job therefore stores
every entry of every current file, duplicates included, and reruns deduplication only for the affected keys.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    lit,
    nullif,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aerostrata.frames import (
    checkpoint_and_count,
    checkpoint_with_metrics,
    passing_tables,
    write_with_metrics,
)
from aerostrata.functions.times import DAY, minute_columns, periods_since_epoch
from aerostrata.operators.bloom import probable_matches
from aerostrata.operators.flatten import (
    LANDING_ORDER,
    explode_readings,
    with_verdict,
    drop_accepted_bodies,
    nullify_duplicate_entries,
)
from aerostrata.operators.joins import broadcast_if_small
from aerostrata.plans.quarantine import Quarantine
from aerostrata.schemas import (
    CITY_COLUMNS_DDL,
    CSV_FIELDS,
    MEASURES,
    POLLUTANT_COLUMNS_DDL,
    READING_KEY,
)
from aerostrata.session import run_in_parallel
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.table import MAX_VERSIONS, Table
from aerostrata.sources.versions import VersionLog
from aerostrata.streaming.job import run_periodically

log = logging.getLogger(__name__)

CHANGE_TYPES = ("inserted", "updated", "deleted")

_KEY_COLUMNS = ("day", *READING_KEY)
_VALUE_COLUMNS = ("ville", "pays", "latitude", "longitude", *MEASURES)
_ENTRY_SCHEMA = f"day bigint, timestamp_utc timestamp, doc_path string, {CITY_COLUMNS_DDL}, aqi int, {POLLUTANT_COLUMNS_DDL}"
_CHANGE_TYPE_EXPR = """
    CASE WHEN before IS NULL THEN 'inserted'
         WHEN after IS NULL THEN 'deleted'
         WHEN NOT before.content <=> after.content THEN 'updated' END"""


class PollResult(NamedTuple):
    """A poll's 1-based sequence number, with its counts of changed files and changed clean rows."""

    check_no: int
    files: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def _extract_entries(parsed_df: DataFrame) -> DataFrame:
    """Extract entries that have a city code. Empty strings become null, matching a round trip through the clean CSV."""
    readings_df = explode_readings(parsed_df, "doc_path").filter("abbr <> ''")
    text_columns = {name: nullif(name, lit("")) for name in ("ville", "pays")}
    return readings_df.withColumns(
        {**text_columns, "day": periods_since_epoch("timestamp_utc", DAY)}
    ).drop("pos")


def _select_side_entries(
    diff_df: DataFrame, side: str, *extra_columns: str
) -> DataFrame:
    return diff_df.select(
        *_KEY_COLUMNS, f"{side}.doc_path", f"{side}.content.*", *extra_columns
    )


class CleanTableWatcher:
    """Maintains the clean table for ``raw`` and its change log under ``folder``.

    Each poll first stages the parsed changed files in a single write. Every table is then updated from the staged data
    and records the poll number, so an interrupted poll is completed on restart even if the raw zone has since changed.
    """

    def __init__(self, raw: RawZone, folder: str, quarantine: Quarantine | None = None):
        spark = self.spark = raw.spark
        self.raw = raw
        self.quarantine = quarantine or Quarantine(spark, f"{folder}/quarantine")
        self.clean = Table(
            spark, f"{folder}/clean", _ENTRY_SCHEMA, _KEY_COLUMNS, day="day"
        )
        self.log = Table(
            spark,
            f"{folder}/changes",
            f"check_no int, change string, {_ENTRY_SCHEMA}",
            ["check_no", *_KEY_COLUMNS],
        )
        self.entries = Table(
            spark,
            f"{folder}/entries",
            _ENTRY_SCHEMA,
            [*_KEY_COLUMNS, "doc_path"],
            day="day",
        )
        manifest_schema = "doc_path string, landing_id bigint, days array<bigint>"
        self.manifest = Table(
            spark, f"{folder}/manifest", manifest_schema, ["doc_path"]
        )
        self._tables = (self.clean, self.log, self.entries, self.manifest)
        self._checks = VersionLog(spark, f"{folder}/checks")

    def check(self) -> PollResult:
        """Poll the raw zone and update the tables. Only changed files are parsed; with none, no table is written."""
        self._apply()
        metadata = {"check_no": self._checks.note().get("check_no", 0) + 1}
        with passing_tables(self.spark), self._checks.write(
            "replace", metadata
        ) as staging_dir:
            changed_df, metadata["files"] = self._changed_files()
            if metadata["files"]:
                invalid_count_expr = (
                    "count_if(verdict <> 'accepted' OR document.abbr = '')"
                )
                (metadata["flawed"],) = write_with_metrics(
                    changed_df, staging_dir, invalid_count_expr
                )
        self._apply()
        counts = (
            [self.log.versions.note()[change_type] for change_type in CHANGE_TYPES]
            if metadata["files"]
            else []
        )
        result = PollResult(metadata["check_no"], metadata["files"], *counts)
        log.info("%s", result)
        return result

    def follow(self, every: str) -> StreamingQuery:
        """Poll immediately and then at interval ``every`` (e.g. "1 minute") until the query is stopped."""
        return run_periodically(self.spark, every, self.check)

    def compact(self) -> list[str]:
        """Compact each table and return the obsolete paths for cleanup."""
        for table in self._tables:
            table.compact()
        version_logs = (self._checks, *(table.versions for table in self._tables))
        return [path for version_log in version_logs for path in version_log.obsolete()]

    def readings(self) -> DataFrame:
        """Return the clean table with the 17 columns of the clean CSV."""
        return self.clean.read().withColumns(minute_columns()).select(*CSV_FIELDS)

    def changes(self) -> DataFrame:
        """Return the change log: one row per poll and changed clean row, with its post-image (pre-image for deletes)."""
        return self.log.read().select(
            "check_no", *READING_KEY, "change", "doc_path", *_VALUE_COLUMNS
        )

    def _changed_files(self) -> tuple[DataFrame, int]:
        """Return the parsed files that differ from the manifest, and their count.

        ``old_days`` lists the partitions of a file's previous entries. Deleted files have a null ``landing_id``.
        """
        landings_df = self.raw.landings()
        manifest_df = self.manifest.read().toDF("doc_path", "old_id", "old_days")
        latest_df = landings_df.groupBy("doc_path").agg(
            F.max(struct(*LANDING_ORDER)).alias("newest")
        )
        joined_df = latest_df.select("doc_path", "newest.*").join(
            manifest_df, "doc_path", "full"
        )
        changed_df, (count, min_landed_micros) = checkpoint_with_metrics(
            joined_df.filter("NOT landing_id <=> old_id"),
            "count(*)",
            "min(unix_micros(landed_at))",
        )
        recent_df = landings_df.filter(
            col("landed_at") >= timestamp_micros(lit(min_landed_micros))
        )
        bodies_df = recent_df.join(
            broadcast_if_small(changed_df.select("landing_id"), count),
            "landing_id",
            "left_semi",
        )
        parsed_df = nullify_duplicate_entries(
            drop_accepted_bodies(with_verdict(bodies_df))
        )
        # Force a sort-merge join: documents are far larger than their file sizes suggest and must not be broadcast.
        return (
            changed_df.select("doc_path", "old_days").join(
                parsed_df.hint("merge"), "doc_path", "left"
            ),
            count,
        )

    def _apply(self) -> None:
        """Apply the latest staged poll to each table that has not yet committed it."""
        poll_metadata = self._checks.note()
        commit_metadata = {"check_no": poll_metadata.get("check_no")}

        def needs_update(table: Table) -> bool:
            return table.versions.note().get("check_no") != commit_metadata["check_no"]

        if not poll_metadata.get("files") or not needs_update(self.manifest):
            return
        days = expr(
            f"array_distinct(transform(array_compact(document.entries.dt), dt -> dt div {DAY}))"
        )
        changed_df = self.spark.read.parquet(self._checks.current()).withColumn(
            "days", days
        )
        # The clean table and change log are derived from the previous entries, so update the entries table after them.
        if needs_update(self.entries):
            delta_df, candidates_df = self._contenders(
                changed_df, poll_metadata["files"]
            )
            diff_df, counts = self._contest(delta_df.unionByName(candidates_df))
            row_changes_df = diff_df.filter("change IS NOT NULL").withColumn(
                "shown", coalesce("after", "before")
            )
            log_df = _select_side_entries(row_changes_df, "shown", "change").withColumn(
                "check_no", lit(commit_metadata["check_no"])
            )
            upserts_df = _select_side_entries(
                diff_df.filter("after IS NOT NULL"), "after"
            )
            deletes_df = diff_df.filter("after IS NULL")
            writes = {
                self.log: partial(self.log.append, log_df, commit_metadata | counts),
                self.clean: partial(
                    self.clean.upsert, upserts_df, deletes_df, commit_metadata
                ),
            }
            run_in_parallel(
                self.spark,
                *(write for table, write in writes.items() if needs_update(table)),
            )
            incoming_df = delta_df.filter("stands")
            # Force a sort-merge join: Spark estimates one entry per file and would broadcast them all.
            retracted_df = delta_df.filter("stood").join(
                incoming_df.hint("merge"), self.entries.key, "left_anti"
            )
            self.entries.upsert(incoming_df, retracted_df, commit_metadata)
        if poll_metadata["flawed"]:
            self._set_aside(changed_df)
        self.manifest.upsert(
            changed_df.filter("landing_id IS NOT NULL"),
            changed_df.filter("landing_id IS NULL"),
            commit_metadata,
        )
        for table in (*self._tables, *self.quarantine.tables):
            table.compact(beyond=MAX_VERSIONS)

    def _contenders(
        self, changed: DataFrame, count: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the added or retracted entries, and the unchanged stored entries that may share their keys.

        ``stood`` and ``stands`` flag whether an entry exists before and after the poll, respectively.
        """
        old_and_new_days = flatten(array_compact(array("days", "old_days")))
        affected_days = [
            day
            for (day,) in changed.select(explode(old_and_new_days)).distinct().collect()
        ]
        paths_df = changed.selectExpr("doc_path", "false AS stands")
        stored_df = self.entries.read(affected_days).join(
            broadcast_if_small(paths_df, count), "doc_path", "left"
        )
        stored_df = stored_df.fillna({"stands": True}).withColumn("stood", lit(True))
        incoming_df = _extract_entries(changed).selectExpr(
            "*", "false AS stood", "true AS stands"
        )
        delta_df, delta_count = checkpoint_and_count(
            incoming_df.unionByName(stored_df.filter("NOT stands"))
        )
        return delta_df, probable_matches(
            stored_df.filter("stands"), delta_df, READING_KEY, delta_count
        )

    @staticmethod
    def _contest(candidates_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the keys whose deduplicated entry changed, even if only its source file, and counts per change type."""
        entry = struct("doc_path", struct(*_VALUE_COLUMNS).alias("content"))
        deduplicated_df = candidates_df.groupBy(*_KEY_COLUMNS).agg(
            F.max(when(col("stood"), entry)).alias("before"),
            F.max(when(col("stands"), entry)).alias("after"),
        )
        diff_df = deduplicated_df.filter("NOT before <=> after").withColumn(
            "change", expr(_CHANGE_TYPE_EXPR)
        )
        result_df, counts = checkpoint_with_metrics(
            diff_df, *(f"count_if(change = '{name}')" for name in CHANGE_TYPES)
        )
        return result_df, dict(zip(CHANGE_TYPES, counts, strict=True))

    def _set_aside(self, changed: DataFrame) -> None:
        missing_city_df = explode_readings(
            changed.filter("coalesce(document.abbr, '') = ''"), "landing_id", "doc_path"
        )
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.files.upsert(
                changed.filter("verdict <> 'accepted'")
            ),
            lambda: self.quarantine.readings.upsert(
                missing_city_df.withColumn("reason", lit("no_city"))
            ),
        )
