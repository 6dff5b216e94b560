"""Live dashboard tables built on Spark's native streaming aggregation; each batch upserts only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from aerostrata.analytics.reports import BOARD_POLLUTANTS
from aerostrata.functions.times import HOUR, periods_since_epoch, start_of_hour
from aerostrata.operators.dedup import SOURCE_ORDER
from aerostrata.streaming.job import StreamJob

TOO_MANY_REQUESTS = 429


class AggregateStream(StreamJob):
    """Base class for streams whose :meth:`prepare` aggregates to one row of ``schema`` per ``key``."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = self.own_table("board", self.schema, self.key)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.board.read()


class LatestReadings(AggregateStream):
    """The latest reading per city. A late-arriving older reading never overwrites it."""

    reads = ("abbr", "timestamp_utc", *SOURCE_ORDER, "ville", "aqi", *BOARD_POLLUTANTS)
    schema = (
        "abbr string, ville string, timestamp_utc timestamp, aqi smallint, "
        + ", ".join(f"{name} double" for name in BOARD_POLLUTANTS)
    )
    key = ("abbr",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = F.max(
            struct("timestamp_utc", *SOURCE_ORDER, "ville", "aqi", *BOARD_POLLUTANTS)
        )
        return (
            stream.filter("abbr IS NOT NULL")
            .groupBy("abbr")
            .agg(latest.alias("latest"))
            .select("abbr", "latest.*")
        )


class FetchHealth(AggregateStream):
    """Provider API errors, throttling and response times per endpoint and hour."""

    reads = ("endpoint", "called_at", "http_status", "elapsed_ms")
    schema = (
        "endpoint string, hour_utc timestamp, calls bigint, no_answer bigint, throttled bigint, "
        "other_errors bigint, mean_elapsed_ms double, max_elapsed_ms int"
    )
    key = ("endpoint", "hour_utc")

    def prepare(self, stream: DataFrame) -> DataFrame:
        status = col("http_status")
        return stream.groupBy(
            "endpoint",
            start_of_hour(periods_since_epoch("called_at", HOUR)).alias("hour_utc"),
        ).agg(
            count("*").alias("calls"),
            count_if(status.isNull()).alias("no_answer"),
            count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            count_if((status >= 400) & (status != TOO_MANY_REQUESTS)).alias(
                "other_errors"
            ),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
