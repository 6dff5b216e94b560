"""Per-city time series operators that avoid sending a high-volume city to a single task.

Readings can arrive every second, so they are partitioned by city and day. Windows over a whole city
only run on rows pre-aggregated to about one per hour, fewer than 9,000 a year.

A *timeline* has the columns ``second`` and ``day``, both counted from the epoch, and at most one row per key,
day and second. If its days overlap (see :func:`split_into_overlapping_blocks`), it also has an ``own`` flag.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lag,
    last,
    lead,
    pmod,
    row_number,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from aerostrata.functions.times import DAY


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _number_runs(df: DataFrame, window: WindowSpec, continues_run: Column) -> DataFrame:
    """Add a 1-based run ID, ``_run``, that increments wherever ``continues_run`` is false or null."""
    flagged = df.withColumn("_run", ~continues_run.eqNullSafe(True))
    return flagged.withColumn("_run", count_if("_run").over(_cumulative_frame(window)))


def split_into_overlapping_blocks(
    df: DataFrame,
    position_col: str,
    size: int,
    back: int = 0,
    ahead: int = 0,
    name: str = "block",
) -> DataFrame:
    """Bucket rows by integer position into blocks that extend ``back`` positions before and ``ahead`` after.

    Adds the block number as ``name``, and an ``own`` flag that is false for rows replicated from another block.
    """
    first_block, own_block, last_block = (
        f"floor(({position_col} + {offset}) / {size})" for offset in (-ahead, 0, back)
    )
    replicated = df.withColumn(
        name,
        expr(
            f"explode(sequence({first_block}, {last_block}))"
            if back or ahead
            else own_block
        ),
    )
    return replicated.withColumn("own", expr(f"{name} = {own_block}"))


def with_trailing_day_totals(
    timeline: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_sum`` and ``<column>_count`` over a trailing 24-hour window with an exclusive start.

    Each day partition must include the whole previous day as overlap. A sliding frame would recompute
    its aggregate for every row. Instead, this adds two running sums: today up to the current time and
    yesterday after that time. This takes linear time and needs no subtraction.
    """
    day_window = Window.partitionBy(key, "day")
    today_frame = _cumulative_frame(day_window.orderBy("second"))
    yesterday_frame = _cumulative_frame(
        day_window.orderBy(pmod("second", DAY).desc(), desc("own"))
    )
    totals = {}
    for name in columns:
        own_value = expr(f"if(own, {name}, null)")
        overlap_value = expr(f"if(own, null, {name})")
        totals[f"{name}_sum"] = zeroifnull(
            F.sum(own_value).over(today_frame)
        ) + zeroifnull(F.sum(overlap_value).over(yesterday_frame))
        totals[f"{name}_count"] = count(own_value).over(today_frame) + count(
            overlap_value
        ).over(yesterday_frame)
    return timeline.withColumns(totals).filter("own")


def with_asof_match(
    timeline: DataFrame, key: str, value: Column, tolerance: int
) -> DataFrame:
    """Add ``match``, the latest non-null ``value`` from an earlier row within ``tolerance`` seconds.

    This is an as-of join that generates no row pairs. Each day partition needs ``tolerance`` seconds of lookback.
    """
    candidate = when(value.isNotNull(), struct("second", value.alias("value")))
    latest = last(candidate, ignorenulls=True).over(
        _preceding_frame(Window.partitionBy(key, "day").orderBy("second"))
    )
    match_within_tolerance = expr(
        f"if(second - match.second <= {tolerance}, match.value, null)"
    )
    return (
        timeline.withColumn("match", latest)
        .filter("own")
        .withColumn("match", match_within_tolerance)
    )


def find_constant_runs(
    timeline: DataFrame,
    key: str,
    value_col: str,
    max_gap: int | None = None,
    min_seconds: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``value_col``, at most ``max_gap`` seconds apart.

    Returns ``key``, ``value_col``, the ``first`` and ``last`` second, and ``row_count`` for each run lasting
    at least ``min_seconds``. Runs are detected per day (gaps and islands). Only a day's first and last
    runs can cross a day boundary, so only those are merged.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        same_value = lag(value_col).over(window).eqNullSafe(col(value_col))
        return (
            same_value
            if max_gap is None
            else same_value & (col(start_col) - lag(end_col).over(window) <= max_gap)
        )

    meets_min_duration = col("last") - col("first") >= min_seconds
    day_window = Window.partitionBy(key, "day").orderBy("second")
    flagged = timeline.select(key, "day", "second", value_col).withColumns(
        {
            "_row": row_number().over(day_window),
            "_starts": ~continues_run(day_window, "second", "second").eqNullSafe(True),
        }
    )
    # Represent each segment by its last row, forward-filling the row number and second at which it started.
    start_exprs = {
        name: F.max(when(col("_starts") | (col("_row") == 1), col(source_col))).over(
            _cumulative_frame(day_window)
        )
        for name, source_col in (("_first_row", "_row"), ("first", "second"))
    }
    segments = (
        flagged.withColumns(
            {
                **start_exprs,
                "last": col("second"),
                "_next_starts": lead("_starts").over(day_window),
            }
        )
        .filter("_next_starts IS NOT FALSE")
        .withColumn("row_count", expr("_row - _first_row + 1"))
    )
    # A day's interior segments are already complete, so each gets its own window partition and is not merged.
    is_boundary = expr("_first_row = 1 OR _next_starts IS NULL")
    candidates = segments.filter(is_boundary | meets_min_duration).withColumn(
        "_lane", when(~is_boundary, col("first"))
    )
    merge_window = Window.partitionBy(key, "_lane").orderBy("first")
    is_new_day = lag("day").over(merge_window) < col("day")
    return (
        _number_runs(
            candidates,
            merge_window,
            is_new_day & continues_run(merge_window, "first", "last"),
        )
        .groupBy(key, "_lane", "_run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
        )
        .filter(meets_min_duration)
        .drop("_lane", "_run")
    )


def with_position_and_next(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the ``next`` row's time in epoch seconds."""
    with_day = df.withColumn("_day", floor(col(time_col) / DAY))
    key_window = Window.partitionBy(key).orderBy("_day")
    day_offsets = (
        with_day.groupBy(key, "_day")
        .agg(count("*").alias("_rows"), F.min(time_col).alias("_opens"))
        .select(
            key,
            "_day",
            zeroifnull(F.sum("_rows").over(_preceding_frame(key_window))).alias(
                "position"
            ),
            lead("_opens").over(key_window).alias("next"),
        )
    )
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    window_exprs = {
        "position": col("position") + row_number().over(day_window),
        "next": coalesce(lead(time_col).over(day_window), "next"),
    }
    return (
        with_day.join(day_offsets, [key, "_day"]).withColumns(window_exprs).drop("_day")
    )


def running_max_before(
    df: DataFrame, key: str, timestamp_col: str, value_col: str, block_seconds: int
) -> DataFrame:
    """Return ``row_count`` and ``maximum_before``, the maximum earlier ``value_col``, per key and timestamp.

    The running maximum is computed within blocks of ``block_seconds`` and carried forward across blocks.
    """
    maxima = df.groupBy(key, timestamp_col).agg(
        F.max(value_col).alias("_peak"), count("*").alias("row_count")
    )
    maxima = maxima.withColumn(
        "_block", floor(unix_seconds(timestamp_col) / block_seconds)
    )
    prior_blocks_frame = _preceding_frame(Window.partitionBy(key).orderBy("_block"))
    prior_block_maxima = (
        maxima.groupBy(key, "_block")
        .agg(F.max("_peak").alias("_peak"))
        .select(
            key, "_block", F.max("_peak").over(prior_blocks_frame).alias("_carried")
        )
    )
    prior_max_in_block = F.max("_peak").over(
        _preceding_frame(Window.partitionBy(key, "_block").orderBy(timestamp_col))
    )
    joined = maxima.join(prior_block_maxima, [key, "_block"])
    return joined.select(
        key,
        timestamp_col,
        "row_count",
        greatest("_carried", prior_max_in_block).alias("maximum_before"),
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    max_gap: int,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's intervals (``first`` to ``last``, in seconds) that overlap or are within ``max_gap``.

    ``aggregations`` maps each extra column to an aggregate that must be safe to reapply to partial results.
    Intervals that start in the same ``max_gap``-second bucket always merge, so they are pre-aggregated
    before the shuffle, leaving one row per key and bucket.
    """
    aggregations = {"first": F.min, "last": F.max, **(aggregations or {})}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    buckets = spans.groupBy(key, floor(col("first") / max_gap)).agg(*agg_exprs)
    key_window = Window.partitionBy(key).orderBy("first")
    within_gap = (
        col("first") - F.max("last").over(_preceding_frame(key_window)) <= max_gap
    )
    return (
        _number_runs(buckets, key_window, within_gap)
        .groupBy(key, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
