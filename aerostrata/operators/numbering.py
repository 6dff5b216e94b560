"""Row numbers and ranks over groups of any size.

A window function processes each group in one task. These operators use range partitioning instead, which
splits a large group across partitions, and offset each partition by the row count of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from aerostrata.frames import checkpoint, checkpoint_and_count, checkpoint_with_metrics
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.skew import (
    HOT_KEY_THRESHOLD,
    transform_by_group_size,
    join_group_stats,
)

# monotonically_increasing_id() stores the row counter in this many low bits, with the partition ID above them.
_ROW_BITS = 33


def with_sequence(
    df: DataFrame, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``start`` in their current order, and return them with the row count.

    The rows are checkpointed, so a number never changes once assigned. Only one count per partition
    is collected to the driver.
    """
    with_id_df = df.withColumn(output_col, monotonically_increasing_id())
    checkpointed_df, (row_count, max_id) = checkpoint_with_metrics(
        with_id_df, "count(*)", f"max({output_col})"
    )
    if not row_count or max_id < row_count:
        return (
            checkpointed_df.withColumn(output_col, col(output_col) + start),
            row_count,
        )
    partition_id_sql = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS int)"
    partition_sizes = dict(
        checkpointed_df.groupBy(expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes))), initial=start
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return (
        checkpointed_df.withColumn(
            output_col, expr(f"{offset_sql} + ({output_col} & {2**_ROW_BITS - 1})")
        ),
        row_count,
    )


def with_sorted_sequence(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    start: int = 1,
    count: int | None = None,
) -> tuple[DataFrame, int]:
    """Sort rows, number them consecutively from ``start``, and return them with the row count.

    Pass ``count`` if ``df`` is checkpointed and unique on ``order_cols``: a small input then needs no extra Spark job.
    """
    if count is not None and count <= HOT_KEY_THRESHOLD:
        single_partition_df = df.coalesce(1).sortWithinPartitions(*order_cols)
        return (
            single_partition_df.withColumn(
                output_col, monotonically_increasing_id() + start
            ),
            count,
        )
    return with_sequence(
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols),
        output_col,
        start,
    )


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. ``group_cols`` must be non-null."""
    sequenced_df, _ = with_sorted_sequence(df, [*group_cols, *order_cols], output_col)
    group_starts_df, count = checkpoint_and_count(
        sequenced_df.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    )
    joined_df = lookup_join(
        sequenced_df, group_starts_df, group_cols, [output_col], count=count
    )
    return joined_df.withColumn(output_col, expr(f"{output_col} - _first + 1")).drop(
        "_first"
    )


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return the frequency (``copies``), ``rank`` and ``group_size`` for each distinct value in each non-null group.

    Each row counts ``weight`` times. Duplicates are aggregated before the sort, so a very frequent
    value does not cause skew.
    """
    value_counts_df = df.groupBy(*group_cols, value_col).agg(
        expr(f"sum({weight}) AS copies")
    )
    partitioned_df = checkpoint(
        value_counts_df.repartitionByRange(*group_cols, value_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.sum("copies").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows"),
        )
        .withColumn("group_size", F.sum("_rows").over(group_window))
    )
    running_total = F.sum("copies").over(
        Window.partitionBy(*group_cols, "_slice").orderBy(value_col)
    )
    rank = col("_before") + running_total - col("copies") + 1
    return partitioned_df.join(offsets_df, [*group_cols, "_slice"]).select(
        *group_cols, value_col, "copies", rank.alias("rank"), "group_size"
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add each row's rank by ascending ``value_col`` within its group. Ties share a rank, as in SQL ``RANK``.

    A group of more than ``threshold`` rows is ranked across multiple tasks.
    """

    def rank_with_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(
            output_col,
            F.rank()
            .over(Window.partitionBy(*group_cols).orderBy(value_col))
            .cast("bigint"),
        )

    def rank_across_partitions(subset_df: DataFrame) -> DataFrame:
        ranked_df = join_group_stats(
            subset_df,
            rank_distinct_values(subset_df, group_cols, value_col),
            [*group_cols, value_col],
            "copies",
            threshold,
        )
        return ranked_df.select(*subset_df.columns, col("rank").alias(output_col))

    return transform_by_group_size(
        df, group_cols, rank_with_window, rank_across_partitions, threshold
    )


def range_partition_by_size(
    df: DataFrame, sizes_df: DataFrame, order_cols: Sequence[str], most: int
) -> tuple[DataFrame, int]:
    """Range-partition ``df`` on ``order_cols`` by size, and return it with the partition count (at least one).

    ``sizes_df`` has the non-null ``order_cols`` and the ``size`` of each row. A partition exceeds ``most`` by less
    than the size of its last key. Spark's own range partitioning balances row counts and ignores row size.
    As in Spark's, tasks receive one boundary key per partition and the rows are shuffled once.
    """
    key = struct(*order_cols)
    ranked_df = rank_distinct_values(
        sizes_df.select(lit(0).alias("whole"), key.alias("key"), "size"),
        ["whole"],
        "key",
        "size",
    )
    lower_bounds_df = ranked_df.groupBy(expr(f"(rank - 1) div {most}")).agg(
        F.min("key").alias("key")
    )
    bounds_array_df = lower_bounds_df.agg(sort_array(collect_list("key")).alias("keys"))
    bounds_df, (num_partitions,) = checkpoint_with_metrics(
        bounds_array_df, "greatest(max(size(keys)), 1)"
    )
    assigned_df = df.withColumn("_portion", lit(0))
    partition_id = col("_portion")
    # Binary search for the last lower bound that is less than or equal to the row's key.
    for bit in reversed(range((num_partitions - 1).bit_length())):
        meets_lower_bound = get(bounds_df.scalar(), partition_id + 2**bit) <= key
        assigned_df = assigned_df.withColumn(
            "_portion",
            when(meets_lower_bound, partition_id + 2**bit).otherwise(partition_id),
        )
    return (
        assigned_df.repartitionById(num_partitions, partition_id).drop("_portion"),
        num_partitions,
    )
