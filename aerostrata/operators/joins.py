"""Join a large DataFrame to a smaller table when the join key may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from aerostrata.frames import estimated_bytes

SALT_BUCKETS = 32

# This many rows of keys and metrics take only kilobytes, so they are broadcast regardless of the threshold.
FEW_ROWS = 1_000


def fits_broadcast(table: DataFrame, count: int | None = None) -> bool:
    """Whether the size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size follows from the ``count`` of its rows where that is known, and is else the optimizer's estimate.
    """
    if count is not None and count <= FEW_ROWS:
        return True
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimated_bytes(table)
        if count is None
        else count * table._jdf.schema().defaultSize()
    ) <= threshold


def broadcast_if_small(table: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if ``table``, of ``count`` rows, fits, else a sort-merge join. Assumes no hot keys.

    Without a hint, Spark uses the size of the underlying files, which may be a hundredth of the in-memory size.
    """
    return broadcast(table) if fits_broadcast(table, count) else table.hint("merge")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread: Sequence[str] = (),
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Join ``df`` to a much smaller ``table``, of ``count`` rows if known: inner, left, left_semi or left_anti.

    The table is broadcast if it fits. Otherwise each join key is salted into ``SALT_BUCKETS`` buckets
    and the table is replicated for each; adaptive query execution alone would not split a hot key
    when the next step groups by that key. The salt is a hash of the ``spread`` columns, which distinguish
    rows with the same key. If there are none, as with exact duplicates, the input partition ID is used.
    Either way, the salt is deterministic across task retries.
    """
    if fits_broadcast(table, count):
        return df.join(broadcast(table), list(on), how)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*spread) if spread else spark_partition_id(), SALT_BUCKETS)
    )
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    # Spark's size estimate ignores the replication, so without the hint it may broadcast every replica.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
