"""Streaming sessionization per city, where late-arriving rows can extend or merge sessions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lead,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from aerostrata.analytics.series import POOR_AQI
from aerostrata.frames import checkpoint, checkpoint_with_metrics
from aerostrata.functions.times import DAY, HOUR, MINUTE, periods_since_epoch
from aerostrata.operators.timelines import merge_spans
from aerostrata.streaming.job import StreamJob, read_nearby_readings

# Far-future sentinel partition for open sessions, which any later row may still change.
_OPEN_DAY = 10**7


class SessionStream(StreamJob):
    """Maintains a table of sessions: a city's events, from ``first`` to ``last``, at most ``max_gap`` seconds apart.

    Sessions are partitioned by the last ``day`` on which a new event could change them. A batch therefore
    reads only the partitions from its earliest day onward, which for on-time data are just the latest ones.
    """

    max_gap: int

    def __init__(
        self, spark: SparkSession, folder: str, name: str, extra_columns_ddl: str
    ):
        super().__init__(spark, folder)
        schema = (
            f"abbr string, day bigint, first bigint, last bigint, {extra_columns_ddl}"
        )
        self.spells = self.own_table(name, schema, ["abbr", "day", "first"], day="day")

    def grown(
        self,
        events_df: DataFrame,
        first_day: int,
        aggregations: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Merge events into the sessions stored from ``first_day`` onward. ``is_new`` flags sessions that received any."""
        stored_df = self.spells.read(range(first_day, _OPEN_DAY + 1))
        existing_df = stored_df.selectExpr(
            "*", "false AS is_new", "array(struct(day, first)) AS pieces"
        )
        new_df = events_df.selectExpr(
            "*", "second AS first", "second AS last", "true AS is_new"
        )
        aggregations = {
            **aggregations,
            "is_new": F.max,
            "pieces": lambda name: flatten(collect_list(name)),
        }
        return merge_spans(
            new_df.unionByName(existing_df, allowMissingColumns=True),
            "abbr",
            self.max_gap,
            aggregations,
        )

    def store(
        self, sessions_df: DataFrame, day: Column, metadata: dict | None = None
    ) -> None:
        """Upsert merged sessions into partition ``day`` and delete the stored sessions they supersede."""
        merged_df = checkpoint(sessions_df.withColumn("day", day))
        superseded_df = merged_df.selectExpr(
            "abbr", "inline(array_remove(pieces, struct(day, first)))"
        )
        self.spells.upsert(merged_df, removed=superseded_df, note=metadata)


class AlertSessions(SessionStream):
    """Groups each city's poor air quality readings into alert sessions with a maximum gap of 90 minutes.

    Alert timestamps are deduplicated against a log. Sessions are committed with the batch ID before
    the log is written, so a replayed batch neither skips nor double-counts a timestamp.
    """

    reads = ("abbr", "timestamp_utc", "aqi")
    max_gap = 90 * MINUTE

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, "sessions", "alert_times bigint, peak_aqi smallint"
        )
        self.log = self.own_table(
            "alerts",
            "abbr string, day bigint, second bigint",
            ["abbr", "second"],
            day="day",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        poor_aqi_df = stream_df.filter(
            col("abbr").isNotNull() & (col("aqi") >= POOR_AQI)
        )
        day = periods_since_epoch("timestamp_utc", DAY).alias("day")
        return poor_aqi_df.select(
            "abbr", day, unix_seconds("timestamp_utc").alias("second"), "aqi"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Log rows have a null AQI after the union, which identifies timestamps that were already counted.
        deduplicated_df = (
            batch_df.unionByName(
                read_nearby_readings(self.log, batch_df), allowMissingColumns=True
            )
            .groupBy("abbr", "day", "second")
            .agg(
                F.max("aqi").alias("peak_aqi"),
                expr("bigint(every(aqi IS NOT NULL)) AS alert_times"),
            )
        )
        alerts_df, (first_day,) = checkpoint_with_metrics(
            deduplicated_df.filter("peak_aqi IS NOT NULL"), "min(day)"
        )
        if first_day is None:
            return
        if self.spells.versions.note().get("batch") != batch_id:
            sessions_df = self.grown(
                alerts_df, first_day, {"alert_times": F.sum, "peak_aqi": F.max}
            ).filter("is_new")
            self.store(
                sessions_df,
                floor((col("last") + self.max_gap) / DAY),
                {"batch": batch_id},
            )
        self.log.append(alerts_df.filter("alert_times = 1"))

    def result(self) -> DataFrame:
        boundary_exprs = [
            "timestamp_seconds(first) AS first_at",
            "timestamp_seconds(last) AS last_at",
        ]
        return self.spells.read().selectExpr(
            "abbr", *boundary_exprs, "alert_times", "peak_aqi"
        )


class FeedOutages(SessionStream):
    """Detects when a city's feed delivers no data for more than three hours, and when it recovers.

    Each stored row is an activity session with the time the feed next resumed, or null if it has not.
    The current time is the latest ``landed_at``, never the wall clock, so rows without a city also advance it.
    """

    reads = ("abbr", "landed_at")
    max_gap = 3 * HOUR

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "outages", "resumed bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("abbr", unix_seconds("landed_at").alias("second"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        (min_second,) = batch_df.agg(F.min("second")).first()
        if min_second is None:
            return
        city_window = Window.partitionBy("abbr").orderBy("first")
        lead_columns = {
            "resumed": lead("first").over(city_window),
            "ends_now": lead("is_new").over(city_window),
        }
        changed_df = (
            self.grown(batch_df, min_second // DAY, {})
            .withColumns(lead_columns)
            .filter("is_new OR ends_now")
        )
        self.store(changed_df, coalesce(floor(col("resumed") / DAY), lit(_OPEN_DAY)))

    def result(self) -> DataFrame:
        latest_arrival = self.spells.read([_OPEN_DAY]).agg(F.max("last")).scalar()
        gap_seconds = coalesce("resumed", latest_arrival) - col("last")
        outages_df = self.spells.read().filter(
            col("abbr").isNotNull() & (gap_seconds > self.max_gap)
        )
        return outages_df.select(
            "abbr",
            timestamp_seconds("last").alias("silent_from"),
            timestamp_seconds("resumed").alias("resumed_at"),
            gap_seconds.alias("silent_seconds"),
        )
