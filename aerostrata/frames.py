"""Helpers for creating, combining, checkpointing and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata.session import get_shared_folder, new_work_folder
from aerostrata.sources import files

# Spark's minimum split size when dividing a file among tasks.
_BYTES_PER_CORE = 4 * 2**20

_temp_tables: ContextVar[list[str]] = ContextVar("passing_tables")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(null AS struct<{schema}>) AS row) WHERE false"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references in a later join back to the source DataFrame.
    return rows.toDF(*rows.columns).checkpoint()


def _observe_metrics(
    rows: DataFrame, aggregates: Sequence[str]
) -> tuple[DataFrame, Callable[[], list]]:
    observation = Observation()
    names = [str(i) for i in range(len(aggregates))]
    metric_exprs = [
        expr(aggregate).alias(name)
        for name, aggregate in zip(names, aggregates, strict=True)
    ]
    return rows.observe(observation, *metric_exprs) if metric_exprs else rows, lambda: [
        observation.get[name] for name in names
    ]


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and compute the SQL ``aggregates`` in the same pass.

    Metrics are collected in the job's final stage, where Spark counts each task once even if it is retried.
    """
    observed_df, get_metrics = _observe_metrics(rows, aggregates)
    return checkpoint(observed_df), get_metrics()


def write_with_metrics(rows: DataFrame, path: str, *aggregates: str) -> list:
    """Write ``rows`` to a new Parquet directory and compute the SQL ``aggregates`` in the same pass."""
    observed_df, get_metrics = _observe_metrics(rows, aggregates)
    observed_df.write.parquet(path)
    return get_metrics()


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *aggregates: str
) -> tuple[DataFrame, list]:
    """Like :func:`checkpoint_with_metrics`, but use Parquet for column pruning and optimizer size statistics."""
    path = new_work_folder(rows.sparkSession, purpose)
    _temp_tables.get([]).append(path)
    metrics = write_with_metrics(rows, path, *aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table in the shared directory."""
    return materialize_with_metrics(rows, purpose)[0]


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temp tables this thread stored in the block, so polling jobs don't accumulate them."""
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, (count,) = checkpoint_with_metrics(rows, "count(*)")
    return checkpointed_df, count


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input across all cores by ``unique_key`` before expensive per-row work.

    Inputs that are already large enough to use all cores are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, unique_key)
        if estimated_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )
