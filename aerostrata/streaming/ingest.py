"""Streaming ingestion into the warehouse and the clean table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from aerostrata.frames import checkpoint_with_metrics
from aerostrata.functions.measures import is_loadable
from aerostrata.functions.times import DAY, minute_columns, periods_since_epoch
from aerostrata.operators.dedup import ARRIVAL_ORDER, SOURCE_ORDER
from aerostrata.operators.flatten import (
    LANDING_ORDER,
    explode_readings,
    with_verdict,
    drop_accepted_bodies,
    nullify_duplicate_entries,
)
from aerostrata.plans.load import load_rows
from aerostrata.plans.quarantine import Quarantine
from aerostrata.schemas import MEASURE_COLUMNS_DDL, MEASURES, MINUTE_KEY, READING_KEY
from aerostrata.session import run_in_parallel
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.warehouse import ParquetWarehouse, Warehouse
from aerostrata.streaming.feed import MAX_BATCH_BYTES, LandingFeed
from aerostrata.streaming.job import StreamJob, run_periodically, read_nearby_readings


class WarehouseStream(StreamJob):
    """Cleans incoming landings in landing order, and loads them into a star schema.

    Each fact comes from the first landing for its city and minute; the fact table itself serves as
    the deduplication state. By default the warehouse and quarantine are stored in the job's folder.
    """

    reads = (*LANDING_ORDER, "doc_path", "body")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse | None = None,
        quarantine: Quarantine | None = None,
    ):
        super().__init__(spark, folder)
        self.warehouse = warehouse or ParquetWarehouse(spark, f"{folder}/warehouse")
        self.quarantine = quarantine or Quarantine(spark, f"{folder}/quarantine")
        self.warehouse.prepare()
        # The warehouse is too large to compact inline; a separate job handles that.
        self.tables += self.quarantine.tables

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = nullify_duplicate_entries(
            drop_accepted_bodies(with_verdict(batch_df))
        )
        validated_df, (rejected_count,) = checkpoint_with_metrics(
            parsed_df, "count_if(verdict <> 'accepted')"
        )
        exploded_df = explode_readings(validated_df, *LANDING_ORDER, "doc_path")
        readings = exploded_df.withColumns(
            {**minute_columns(), "loadable": is_loadable()}
        )
        loadable_count, unloadable_count = readings.selectExpr(
            "count_if(loadable)", "count_if(NOT loadable)"
        ).first()
        order = [*LANDING_ORDER, "timestamp_utc"]
        writes = [
            partial(
                load_rows,
                self.warehouse,
                readings.filter("loadable"),
                loadable_count,
                order,
                ["landing_id"],
            )
        ]
        if rejected_count:
            writes.append(
                partial(
                    self.quarantine.files.upsert,
                    validated_df.filter("verdict <> 'accepted'"),
                )
            )
        if unloadable_count:
            quarantined_df = readings.filter("NOT loadable").withColumn(
                "reason", lit("not_loadable")
            )
            writes.append(partial(self.quarantine.readings.upsert, quarantined_df))
        run_in_parallel(self.spark, *writes)

    def follow(
        self,
        raw: RawZone,
        interval: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Ingest a raw folder, including its history, in batches of ``batch_bytes``, checkpointing after each.

        The query stops once it has caught up, unless a polling ``interval`` is given. Each poll runs as many
        batches as needed to drain the backlog. An overwritten file is treated as a new landing.
        """
        feed = LandingFeed(raw, f"{self.folder}/feed", batch_bytes)
        if interval is None:
            return self.start(feed.stream())

        def poll_and_load() -> None:
            load_query = self.start(feed.stream())
            while not load_query.awaitTermination(1):
                if not scheduler_query.isActive:
                    load_query.stop()

        scheduler_query = run_periodically(self.spark, interval, poll_and_load)
        return scheduler_query

    def result(self) -> DataFrame:
        return (
            self.warehouse.star()
            .named_facts()
            .select(*MINUTE_KEY, "landing_id", *MEASURES)
        )


class CleanTableStream(StreamJob):
    """Maintains one row per city and second, with the last version by ``SOURCE_ORDER`` and the first-seen version."""

    reads = (*READING_KEY, *ARRIVAL_ORDER, *MEASURES)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        version_ddl = f"doc_path string, pos int, {MEASURE_COLUMNS_DDL}"
        first_seen_ddl = f"first_seen struct<landed_at timestamp, {version_ddl}>"
        schema = f"abbr string, timestamp_utc timestamp, day bigint, {version_ddl}, {first_seen_ddl}"
        self.clean = self.own_table("clean", schema, ["day", *READING_KEY], day="day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_seen = struct(*ARRIVAL_ORDER, *MEASURES).alias("first_seen")
        day = periods_since_epoch("timestamp_utc", DAY).alias("day")
        return stream.filter("abbr IS NOT NULL").select(
            *READING_KEY, day, *SOURCE_ORDER, *MEASURES, first_seen
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_nearby_readings(self.clean, batch_df).withColumn(
            "arrived", lit(False)
        )
        merged_df = (
            batch_df.withColumn("arrived", lit(True))
            .unionByName(existing_df)
            .groupBy(*self.clean.key)
            .agg(
                F.max(struct(*SOURCE_ORDER, *MEASURES)).alias("winner"),
                F.min("first_seen").alias("first_seen"),
                F.max("arrived").alias("arrived"),
            )
        )
        self.clean.upsert(
            merged_df.filter("arrived").select(
                *self.clean.key, "winner.*", "first_seen"
            )
        )

    def result(self) -> DataFrame:
        revised = " OR ".join(
            f"{name} IS DISTINCT FROM first_seen.{name}" for name in MEASURES
        )
        first_cols = [
            "first_seen.aqi AS first_aqi",
            "first_seen.landed_at AS first_landed_at",
        ]
        return self.clean.read().selectExpr(
            *READING_KEY, "doc_path", *MEASURES, *first_cols, f"{revised} AS revised"
        )
