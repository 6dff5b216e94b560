"""Skew handling: choose an execution plan based on the size of the largest groups.

A normal-sized group is cheapest to process in one task, after a single shuffle. A hot key would make
that task a straggler, so its rows are pre-aggregated or sorted across the cluster instead. Group sizes
are counted first, reading only the key columns. The counts affect the plan, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.frames import checkpoint_and_count, checkpoint_with_metrics
from aerostrata.operators.joins import lookup_join
from aerostrata.session import task_count

HOT_KEY_THRESHOLD = 50_000

# A group is skewed only if it exceeds both this row count and this fraction of the average rows per task.
HARMLESS_ROWS = 5_000
MAX_BALANCED_FRACTION = 0.25

Transform = Callable[[DataFrame], DataFrame]


def repartition_if_balanced(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key`` unless it is skewed, so later steps whose keys include it share one shuffle.

    Skewed input is returned unchanged, and each later step pre-aggregates it before its own shuffle.
    """
    max_group_size, total_rows = (
        df.groupBy(*key).count().agg(F.max("count"), F.sum("count")).first()
    )
    if total_rows and max_group_size > max(
        HARMLESS_ROWS, MAX_BALANCED_FRACTION * total_rows / task_count(df.sparkSession)
    ):
        return df
    return df.repartition(*key)


def transform_by_group_size(
    df: DataFrame,
    key: Sequence[str],
    ordinary: Transform,
    crowded: Transform,
    limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply ``ordinary`` to groups of up to ``limit`` rows and ``crowded`` to larger ones, then union the results.

    The ``key`` columns must not be null.
    """
    hot_keys, hot_key_count = checkpoint_and_count(
        df.groupBy(*key).count().filter(f"count > {limit}").drop("count")
    )
    if not hot_key_count:
        return ordinary(df)
    normal_df, hot_df = (
        lookup_join(df, hot_keys, key, how=how, count=hot_key_count)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(normal_df).unionByName(crowded(hot_df))


def join_group_stats(
    df: DataFrame,
    group_stats: DataFrame,
    key: Sequence[str],
    size: str,
    limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Left join ``df`` to its own ``group_stats``, where the ``size`` column holds each group's row count.

    Groups with more than ``limit`` rows use a lookup join to avoid skew; the rest use a regular join.
    """
    group_stats, (hot_key_count,) = checkpoint_with_metrics(
        group_stats, f"count_if({size} > {limit})"
    )
    if not hot_key_count:
        return df.join(group_stats, list(key), "left")
    hot_stats = group_stats.filter(f"{size} > {limit}")
    normal_df, hot_df = (
        lookup_join(df, hot_stats, key, how=how, count=hot_key_count)
        for how in ("left_anti", "inner")
    )
    return normal_df.join(group_stats, list(key), "left").unionByName(hot_df)
