"""Streams over the first version of each reading: daily means, sliding windows and matched feeds."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    unix_seconds,
    window,
)
from pyspark.sql.types import StructType

from aerostrata.analytics.reports import BAD_DAY_AQI
from aerostrata.frames import checkpoint
from aerostrata.functions.measures import valid_concentration
from aerostrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_day_to_date,
    periods_since_epoch,
)
from aerostrata.operators.dedup import ARRIVAL_ORDER, keep_first
from aerostrata.operators.timelines import split_into_overlapping_blocks
from aerostrata.schemas import READING_KEY
from aerostrata.session import run_in_parallel
from aerostrata.streaming.job import StreamJob, read_nearby_readings


class FirstVersionStream(StreamJob):
    """Stores the earliest-landed version of each reading, and maintains a table derived from those.

    Each batch is deduplicated against the stored readings for its cities and days, plus ``reach_days``
    on either side. The derived rows affected by the batch are then recomputed, so the result is correct
    regardless of arrival order. A reading identical to a stored one is treated as new again, which makes
    replays idempotent: an interrupted batch is completed, and a finished one writes the same rows.
    """

    # DDL of the value columns stored with each reading, and the deduplication key.
    values: str
    identity: tuple[str, ...] = READING_KEY
    reach_days = 0
    # Schema and key of the derived table, and a SQL expression over the key giving the day used for partitioning.
    schema: str
    key: tuple[str, ...]
    day: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_ddl = "abbr string, timestamp_utc timestamp, day bigint, landed_at timestamp, doc_path string, pos int"
        self.reads = (
            *READING_KEY,
            *ARRIVAL_ORDER,
            *StructType.fromDDL(self.values).names,
        )
        self.seen = self.own_table(
            "seen", f"{base_ddl}, {self.values}", self.identity, day="day"
        )
        self.derived = self.own_table(
            "derived", f"{self.schema}, day bigint", self.key, day="day"
        )

    @abstractmethod
    def derive(self, readings: DataFrame) -> DataFrame:
        """Compute the derived rows that depend on any of the ``readings`` flagged ``is_new``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = periods_since_epoch("timestamp_utc", DAY).alias("day")
        return stream.filter("abbr IS NOT NULL").select(*self.reads, day)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_nearby_readings(self.seen, batch_df, self.reach_days)
        union_df = batch_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        readings = checkpoint(
            keep_first(union_df, self.identity, [*ARRIVAL_ORDER, desc("is_new")])
        )
        run_in_parallel(
            self.spark,
            lambda: self.derived.upsert(
                self.derive(readings).withColumn("day", expr(self.day))
            ),
            lambda: self.seen.append(readings.filter("is_new")),
        )

    def result(self) -> DataFrame:
        return self.derived.read().drop("day")


class DailyAqi(FirstVersionStream):
    """Daily mean and maximum AQI per city, with a flag for bad air quality days."""

    values = "aqi smallint"
    schema = "abbr string, date_utc date, row_count bigint, mean_aqi double, max_aqi smallint, bad_day boolean"
    key = ("abbr", "date_utc")
    day = "unix_date(date_utc)"

    def derive(self, readings: DataFrame) -> DataFrame:
        daily_df = readings.groupBy(
            "abbr", epoch_day_to_date(col("day")).alias("date_utc")
        ).agg(
            count("aqi").alias("row_count"),
            avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
            (F.sum("aqi") >= count("aqi") * BAD_DAY_AQI).alias("bad_day"),
            F.max("is_new").alias("is_new"),
        )
        return daily_df.filter("is_new")

    def result(self) -> DataFrame:
        return super().result().filter("row_count > 0")


class SlidingParticulates(FirstVersionStream):
    """Mean and maximum PM2.5 per city over 24-hour windows that slide every 6 hours."""

    values = "pm2_5 double"
    reach_days = 1
    schema = "abbr string, window_start timestamp, row_count bigint, mean_pm2_5 double, max_pm2_5 double"
    key = ("abbr", "window_start")
    day = f"unix_seconds(window_start) div {DAY}"

    def derive(self, readings: DataFrame) -> DataFrame:
        concentration = valid_concentration("pm2_5")
        windowed_df = readings.groupBy(
            "abbr", window("timestamp_utc", "24 hours", "6 hours")
        ).agg(
            count(concentration).alias("row_count"),
            avg(concentration).alias("mean_pm2_5"),
            F.max(concentration).alias("max_pm2_5"),
            F.max("is_new").alias("is_new"),
        )
        return windowed_df.filter("is_new").withColumn(
            "window_start", col("window.start")
        )

    def result(self) -> DataFrame:
        return super().result().filter("row_count > 0")


class FeedMatches(FirstVersionStream):
    """Joins each snapshot to the same city's hourly readings within 30 minutes, regardless of arrival order."""

    values = "doc_kind string, aqi smallint"
    identity = (*READING_KEY, "doc_kind")
    reach_days = 1
    schema = (
        "abbr string, snapshot_at timestamp, hourly_at timestamp, snapshot_aqi smallint, hourly_aqi smallint, "
        "agree boolean"
    )
    key = ("abbr", "snapshot_at", "hourly_at")
    day = f"unix_seconds(snapshot_at) div {DAY}"
    tolerance = 30 * MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter("doc_kind IN ('snapshot', 'hourly')"))

    def derive(self, readings: DataFrame) -> DataFrame:
        def build_join_side(kind: str, overlap: int) -> DataFrame:
            df = readings.filter(col("doc_kind") == kind).withColumn(
                "second", unix_seconds("timestamp_utc")
            )
            reading = struct("timestamp_utc", "second", "aqi", "is_new").alias(kind)
            return split_into_overlapping_blocks(
                df, "second", HOUR, overlap, overlap
            ).select("abbr", "block", reading)

        return (
            build_join_side("snapshot", 0)
            .join(build_join_side("hourly", self.tolerance), ["abbr", "block"])
            .filter(
                f"abs(snapshot.second - hourly.second) <= {self.tolerance} AND (snapshot.is_new OR hourly.is_new)"
            )
            .selectExpr(
                "abbr",
                "snapshot.timestamp_utc AS snapshot_at",
                "hourly.timestamp_utc AS hourly_at",
                "snapshot.aqi AS snapshot_aqi",
                "hourly.aqi AS hourly_aqi",
                "snapshot.aqi = hourly.aqi AS agree",
            )
        )
