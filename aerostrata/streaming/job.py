"""Shared infrastructure for streaming jobs: storage, checkpointing and idempotent micro-batches.

Backfills can arrive months late, so no job uses a watermark, which would drop them. Jobs with
small state use Spark's state store. Jobs that must track every reading keep their state in
tables partitioned by day, and read only the partitions that a batch affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from aerostrata.frames import checkpoint_with_metrics
from aerostrata.operators.joins import fits_broadcast
from aerostrata.session import new_work_folder
from aerostrata.sources.replay import replay_in_batches
from aerostrata.sources.table import MAX_VERSIONS, Table


def run_periodically(
    spark: SparkSession, every: str, callback: Callable[[], object]
) -> StreamingQuery:
    """Start a streaming query that runs ``callback`` now and then at interval ``every``. An error terminates it."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = rate_stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: callback()
    ).trigger(processingTime=every)
    return writer.start(checkpointLocation=new_work_folder(spark, "clock"))


def read_nearby_readings(
    table: Table, batch_df: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Return stored rows that match a batch row on ``abbr`` and are within ``margin_days`` of its ``day``.

    The affected days are collected for partition pruning. The date range bounds the size of that list.
    """
    if not table.versions.live():
        return table.read()
    day_range_expr = (
        f"explode(sequence(day - {margin_days}, day + {margin_days})) AS day"
    )
    city_days_df = (
        batch_df.select("abbr", "day").distinct().selectExpr("abbr", day_range_expr)
    )
    keys_df, (key_count, days) = checkpoint_with_metrics(
        city_days_df, "count(*)", "collect_set(day)"
    )
    keys_df = broadcast(keys_df) if fits_broadcast(keys_df, key_count) else keys_df
    return table.read(days).join(keys_df, ["abbr", "day"], "left_semi")


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update the tables under ``folder``.

    Spark replays the uncommitted batch after a restart, so :meth:`absorb` must be idempotent,
    even if the batch was partially written.
    """

    # Required input columns.
    reads: tuple[str, ...]
    output_mode = "append"
    # Compaction threshold: each batch adds a table version, and tables with more than this are compacted.
    most_versions = MAX_VERSIONS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[Table] = []

    def own_table(
        self, name: str, schema: str, key: Sequence[str] = (), day: str | None = None
    ) -> Table:
        """Return a table in the job's folder and register it for automatic compaction."""
        self.tables.append(Table(self.spark, f"{self.folder}/{name}", schema, key, day))
        return self.tables[-1]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at interval ``every`` (e.g. "1 hour"), or run until caught up if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def replay(
        self, archive_df: DataFrame, arrival_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay an archive in ``arrival_col`` order, restarting the query between batches."""
        input_dir = f"{self.folder}/inbox"
        archive_df = archive_df.select(*dict.fromkeys([*self.reads, arrival_col]))
        for _ in replay_in_batches(archive_df, arrival_col, input_dir, num_batches):
            self.catch_up(
                self.spark.readStream.schema(archive_df.schema).parquet(
                    input_dir, recursiveFileLookup=True
                )
            )
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_df, batch_id)
        for table in self.tables:
            table.compact(beyond=self.most_versions)
