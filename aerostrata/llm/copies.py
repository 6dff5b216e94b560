"""Helpers for re-aggregating exploded rows while preserving exact duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    lit,
    spark_partition_id,
)

SOURCE_PARTITION = "origin"


def with_source_partition(df: DataFrame) -> DataFrame:
    """Add the partition id as ``SOURCE_PARTITION``, which splits large duplicate groups and is stable across retries."""
    return df.withColumn(SOURCE_PARTITION, spark_partition_id())


def aggregate_per_row(
    exploded: DataFrame, key_cols: Sequence[str], is_first: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate ``exploded`` to one row per source row. ``is_first`` must be true for exactly one part of each row.

    Rows with the same ``key_cols`` and ``SOURCE_PARTITION`` are shuffled as one row with a count, then replicated.
    """
    grouped = exploded.groupBy(SOURCE_PARTITION, *key_cols).agg(
        *aggregates, count_if(is_first).cast("int").alias("copies")
    )
    return grouped.withColumn(
        "copies", explode(array_repeat(lit(True), col("copies")))
    ).drop(SOURCE_PARTITION, "copies")
