"""DataFrame helpers for materializing intermediate tables, hash-based sampling and adding columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from aerostrata.frames import write_with_metrics
from aerostrata.session import task_count, new_work_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_BUCKETS = 2**53
_MAX_TASK_WAVES = 4


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up a write's shuffle files as soon as it finishes, not at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_with_metrics(
    df: DataFrame, label: str, *aggregates: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and compute the SQL ``aggregates`` in the same pass. Null metrics are returned as 0."""
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    with releasing_shuffles(spark):
        metrics = write_with_metrics(df, path, *aggregates)
    return spark.read.schema(df.schema).parquet(path), [
        metric or 0 for metric in metrics
    ]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics. In a
    join, Spark therefore broadcasts it only within the threshold, and can otherwise split the other side's skewed keys.
    """
    return materialize_with_metrics(df, label)[0]


def partition_count_for_groups(spark: SparkSession, num_groups: int) -> int:
    """Return the partition count for ``num_groups`` bounded-size groups, which each task processes one at a time.

    With two partitions per group, hashing gives most groups their own task. The count is capped based on the
    session's parallelism, since shuffling into millions of partitions costs more than processing them.
    """
    return min(2 * num_groups, _MAX_TASK_WAVES * task_count(spark))


def is_sampled(hash_value: Column, fraction: Column | float) -> Column:
    """Return whether ``hash_value`` falls in a deterministic sample covering ``fraction`` of the hash space."""
    return pmod(hash_value, lit(_SAMPLE_BUCKETS)) < fraction * float(_SAMPLE_BUCKETS)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column, overwriting any column with the same name."""
    struct_col = unique_column_name(df, "_result")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter ``docs`` by a ``condition`` on the columns ``annotate`` derives from ``text``. Rows are returned unchanged."""
    return (
        annotate(docs.select("text", F.struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )
