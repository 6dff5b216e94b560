"""Deduplication rules for readings.

Cleaning keeps the *last* version of each second; loading keeps the *first* reading of each minute.
Every rule uses a total order, so results do not depend on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, struct, unix_seconds

from aerostrata.functions.measures import is_loadable
from aerostrata.functions.times import DAY, MINUTE, minute_columns
from aerostrata.operators.skew import repartition_if_balanced
from aerostrata.operators.timelines import split_into_overlapping_blocks
from aerostrata.schemas import MEASURES, READING_KEY

SOURCE_ORDER = ("doc_path", "pos")
ARRIVAL_ORDER = ("landed_at", *SOURCE_ORDER)


def keep_first(
    df: DataFrame,
    key_cols: Sequence[str | Column],
    order_cols: Sequence[str | Column],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows for each key.

    Spark applies the limit on both sides of the shuffle, so even a hot key shuffles at most ``limit``
    rows per input partition, and unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )


def deduplicate_entries(readings_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns once per document entry. Duplicates are combined map-side, before the shuffle."""
    return readings_df.select(*SOURCE_ORDER, *columns).distinct()


def partition_by_city_day(readings_df: DataFrame, back: int = 0) -> DataFrame:
    """Partition readings with a non-null city by city and day, adding ``second`` and ``day`` since the epoch.

    Deduplication and downstream per-day operations then share one shuffle. With ``back``, each day
    also gets copies of the readings from the preceding ``back`` seconds, with ``own`` set to false.
    """
    with_second_df = readings_df.filter("abbr IS NOT NULL").withColumn(
        "second", unix_seconds("timestamp_utc")
    )
    return repartition_if_balanced(
        split_into_overlapping_blocks(with_second_df, "second", DAY, back, name="day"),
        ["abbr", "day"],
    )


def clean_readings(
    readings_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by city and second, keeping the last reading by path, then position, even if it has nulls.

    History files sort after hourly ones, so a backfill takes precedence regardless of when it landed.
    ``partition_cols`` are time-derived columns that the rows are partitioned by or should be sorted by.
    """
    key_cols = ["abbr", *partition_cols, "timestamp_utc"]
    return keep_first(
        readings_df.filter("abbr IS NOT NULL"),
        key_cols,
        [desc(name) for name in SOURCE_ORDER],
    )


def clean_timeline(readings_df: DataFrame, back: int = 0) -> DataFrame:
    """Return the clean readings laid out as in :func:`partition_by_city_day`, sorted by time within each day."""
    return clean_readings(partition_by_city_day(readings_df, back), ["day", "second"])


def clean_readings_with_versions(readings_df: DataFrame) -> DataFrame:
    """Return the clean readings with their source and the number of ``versions`` before deduplication."""
    key_cols = ["abbr", "day", "timestamp_utc"]
    return (
        keep_first(
            partition_by_city_day(readings_df), [*key_cols, *SOURCE_ORDER], SOURCE_ORDER
        )
        .groupBy(*key_cols)
        .agg(
            F.max(struct(*SOURCE_ORDER, "ville", *MEASURES)).alias("winner"),
            count("*").alias("versions"),
        )
        .select(*READING_KEY, "versions", "winner.*")
        .select(*READING_KEY, *SOURCE_ORDER, "versions", "ville", *MEASURES)
    )


def get_loadable_readings(readings_df: DataFrame) -> DataFrame:
    """Return the clean readings that the warehouse accepts, with no fallback to superseded versions."""
    return clean_readings(readings_df).filter(is_loadable())


def first_per_minute(
    readings_df: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the facts a rebuild would produce: the earliest loadable clean reading per city and minute.

    ``collapsed`` is the number of loadable clean readings in that minute, at most 60.
    """
    partitioned_df = partition_by_city_day(
        readings_df.withColumn("loadable", is_loadable())
    )
    clean_df = clean_readings(
        partitioned_df.withColumn("minute", floor(col("second") / MINUTE)),
        ["day", "minute"],
    )
    minute_window = Window.partitionBy("abbr", "day", "minute").orderBy("timestamp_utc")
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        clean_df.filter("loadable")
        .withColumns(
            {
                "place": F.row_number().over(minute_window),
                "collapsed": count("*").over(full_minute_window),
            }
        )
        .filter("place = 1")
        .withColumns(minute_columns())
        .select("abbr", "date_utc", "heure_utc", "timestamp_utc", "collapsed", *columns)
    )
