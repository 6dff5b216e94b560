"""Table maintenance: revisions, weekday repair, the daily summary and coverage sketches."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trunc,
    xxhash64,
)

from aerostrata.analytics.summaries import daily_summary
from aerostrata.frames import checkpoint_and_count, checkpoint_with_metrics
from aerostrata.functions.times import as_utc, is_on_days, utc_date
from aerostrata.operators.dedup import first_per_minute
from aerostrata.operators.joins import fits_broadcast
from aerostrata.operators.star import weekday_columns
from aerostrata.plans.load import merge_dimensions
from aerostrata.schemas import MEASURES, MINUTE_KEY
from aerostrata.sources.database import SqlWarehouse, Upsert
from aerostrata.sources.table import Table
from aerostrata.sources.warehouse import FACTS, ParquetWarehouse


def _rebuild_facts(readings: DataFrame) -> DataFrame:
    return first_per_minute(
        readings, ["ville", "pays", "latitude", "longitude", *MEASURES]
    )


def apply_revisions(warehouse: ParquetWarehouse, readings: DataFrame) -> DataFrame:
    """Upsert facts from ``readings`` without a reset, and return the ``fait_id`` of each updated fact.

    Changed facts keep their id and have all nine measures overwritten. New facts are inserted and none
    are deleted. Only the changes are written, and each step is atomic.
    """
    star = warehouse.star()
    rebuilt = _rebuild_facts(readings)
    existing = star.facts.select(
        *FACTS.key, "fait_id", struct(*MEASURES).alias("stored")
    )
    # Join on the natural key because new dimension members have no surrogate key yet.
    with_natural_keys = (
        replace(star, facts=existing)
        .named_facts()
        .select(*MINUTE_KEY, *existing.columns)
    )
    diff = rebuilt.join(with_natural_keys, list(MINUTE_KEY), "left").filter(
        ~struct(*MEASURES).eqNullSafe(col("stored"))
    )
    changes, (insert_count, update_count) = checkpoint_with_metrics(
        diff.drop("stored"), "count_if(fait_id IS NULL)", "count(fait_id)"
    )
    inserts = changes.filter("fait_id IS NULL").drop(*FACTS.key)
    updates = changes.filter("fait_id IS NOT NULL")
    if insert_count:
        dimensions = merge_dimensions(warehouse, inserts, ["timestamp_utc"])
        warehouse.facts.insert(
            dimensions.with_keys(inserts, ["timestamp_utc"]).select(
                *FACTS.key, *MEASURES
            )
        )
    if update_count:
        warehouse.facts.update(updates.repartitionByRange(*FACTS.key))
    return updates.select("fait_id")


def upsert_database_revisions(warehouse: SqlWarehouse, readings: DataFrame) -> Upsert:
    """Upsert facts into a SQL warehouse, like :func:`apply_revisions` but with change detection in the database.

    Existing facts are not read into Spark, and readers never see an empty warehouse as they would during a reset.
    """
    rebuilt, count = checkpoint_and_count(_rebuild_facts(readings))
    warehouse.prepare()
    dimensions = merge_dimensions(warehouse, rebuilt, ["timestamp_utc"])
    return warehouse.facts.upsert(
        dimensions.with_keys(rebuilt, ["timestamp_utc"]).select(*FACTS.key, *MEASURES),
        count,
    )


def correct_weekdays(warehouse: ParquetWarehouse) -> DataFrame:
    """Correct the weekdays in the date dimension, and return its rows with ``old_nom_jour`` and ``changed``."""
    expected = weekday_columns()
    is_incorrect = (col("jour_semaine") != expected["jour_semaine"]) | (
        col("nom_jour") != expected["nom_jour"]
    )
    corrected = warehouse.dates.read().withColumns(
        {**expected, "old_nom_jour": col("nom_jour"), "changed": is_incorrect}
    )
    if not corrected.filter("changed").isEmpty():
        warehouse.dates.replace(corrected)
    return corrected


class DailySummary(Table):
    """A materialised summary per city and day. ``refreshed`` flags rows recomputed since the last full build."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "abbr string, date_utc date, row_count bigint, mean_aqi double, max_aqi smallint, "
            "mean_pm2_5 double, mean_pm10 double, mean_no2 double, refreshed boolean"
        )
        super().__init__(spark, path, schema, ["abbr", "date_utc"], day="date_utc")

    def build(self, readings: DataFrame) -> None:
        """Rebuild the summary from all ``readings``."""
        self.replace(daily_summary(readings).withColumn("refreshed", lit(False)))

    def refresh(self, readings: DataFrame, since: datetime) -> None:
        """Fully recompute only the city-days with a reading that landed at or after ``since``.

        Those days are pushed down as timestamp ranges, so the scan skips other days' files and row groups.
        """
        with_date = readings.filter("abbr IS NOT NULL").withColumn(
            "date_utc", utc_date("timestamp_utc")
        )
        recent_keys = (
            with_date.filter(col("landed_at") >= as_utc(since))
            .select(*self.key)
            .distinct()
        )
        affected_keys, (key_count, days) = checkpoint_with_metrics(
            recent_keys, "count(*)", "collect_set(unix_date(date_utc))"
        )
        if not key_count:
            return
        affected_keys = (
            broadcast(affected_keys)
            if fits_broadcast(affected_keys, key_count)
            else affected_keys
        )
        affected_readings = with_date.filter(is_on_days("timestamp_utc", days)).join(
            affected_keys, self.key, "left_semi"
        )
        self.upsert(daily_summary(affected_readings).withColumn("refreshed", lit(True)))


class CoverageSketches(Table):
    """Monthly HyperLogLog sketches of the cities and readings in the archive.

    Each sketch uses at most 16 KB regardless of archive size and has a standard error of 0.6 percent.
    """

    PRECISION = 15

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "period string, row_count bigint, cities binary, city_times binary",
            ["period"],
        )

    def build(self, readings: DataFrame) -> None:
        """Build the sketches in a single pass over ``readings``, without deduplication."""
        month = trunc(utc_date("timestamp_utc"), "month").alias("month")
        sketches = (
            readings.filter("abbr IS NOT NULL")
            .groupBy(month)
            .agg(
                F.count("*").alias("row_count"),
                hll_sketch_agg(xxhash64("abbr"), self.PRECISION).alias("cities"),
                hll_sketch_agg(xxhash64("abbr", "timestamp_utc"), self.PRECISION).alias(
                    "city_times"
                ),
            )
        )
        self.replace(sketches.withColumn("period", date_format("month", "yyyy-MM")))

    def by_month(self) -> DataFrame:
        """Return each month's exact ``row_count`` and approximate distinct counts of ``cities`` and ``city_times``."""
        return self.read().withColumns(
            {name: hll_sketch_estimate(name) for name in ("cities", "city_times")}
        )

    def over(self, first: str | None = None, last: str | None = None) -> DataFrame:
        """Return the same counts over an inclusive ``yyyy-MM`` range (None is unbounded), or no row if it is empty."""
        sketches = self.read().filter(
            col("period").between(first or col("period"), last or col("period"))
        )
        estimates = [
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("cities", "city_times")
        ]
        return sketches.agg(F.sum("row_count").alias("row_count"), *estimates).filter(
            "row_count > 0"
        )
