"""Replay archived tables in their original input format, to rerun the jobs that ingested them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from aerostrata.frames import repartition_if_small
from aerostrata.functions.times import HOUR, as_utc, periods_since_epoch
from aerostrata.schemas import CSV_FIELDS
from aerostrata.session import task_count
from aerostrata.sources import files
from aerostrata.sources.clean_csv import CSV_OPTIONS, read_csv_text


def _list_partitions(spark: SparkSession, folder: str, column: str) -> dict[int, str]:
    """Map each value of an integer partition column to its folder, in ascending order."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.startswith(f"{column}=")
    ]
    return dict(
        sorted(
            (int(name.removeprefix(f"{column}=")), f"{folder}/{name}") for name in names
        )
    )


def write_csv_files(deliveries: DataFrame, folder: str) -> dict[int, str]:
    """Write each delivery as a CSV in ``row_no`` order, and return their paths, oldest first."""
    partitioned_df = deliveries.repartitionByRange(
        task_count(deliveries.sparkSession), "delivery", "row_no"
    )
    sorted_df = partitioned_df.sortWithinPartitions("delivery", "row_no").select(
        "delivery", *CSV_FIELDS
    )
    sorted_df.write.partitionBy("delivery").options(**CSV_OPTIONS).csv(folder)
    return _list_partitions(deliveries.sparkSession, folder, "delivery")


def write_latest_csv(deliveries: DataFrame, folder: str) -> str:
    """Write the highest-numbered ``delivery`` as a CSV in ``row_no`` order, and return its path."""
    (latest,) = deliveries.agg(F.max("delivery")).first()
    return write_csv_files(deliveries.filter(col("delivery") == latest), folder).get(
        latest, folder
    )


def round_trip_csv(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write all deliveries to one CSV and read it back, with ``row_no`` and ``delivery`` as extra columns."""
    repartition_if_small(deliveries, "row_no").write.options(**CSV_OPTIONS).csv(folder)
    raw_df = read_csv_text(
        deliveries.sparkSession, folder, ["row_no", "delivery", *CSV_FIELDS]
    )
    return raw_df.withColumns(
        {
            "row_no": col("row_no").cast("bigint"),
            "delivery": col("delivery").cast("int"),
        }
    )


def replay_in_batches(
    df: DataFrame, arrival_col: str, inbox: str, num_batches: int = 3
) -> Iterator[str]:
    """Replay ``df`` into a new Parquet ``inbox`` in ``arrival_col`` order, yielding each batch folder once added.

    Batches are roughly equal in size, and rows that arrived in the same hour stay in the same batch.
    """
    spark = df.sparkSession
    staging_path = f"{inbox}-waiting"
    hour = periods_since_epoch(arrival_col, HOUR)
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    boundaries = df.agg(percentile_approx(hour, quantiles, 100)).first()[0] or []
    batch_id = sum(
        ((hour > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    df.withColumn("instalment", batch_id).write.partitionBy("instalment").parquet(
        staging_path
    )
    files.create_folder(spark, inbox)
    for batch_id, folder in _list_partitions(spark, staging_path, "instalment").items():
        files.move(spark, folder, f"{inbox}/{batch_id}")
        yield f"{inbox}/{batch_id}"


def replay_snapshots(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime], folder: str
) -> Iterator[None]:
    """Incrementally append ``df`` to a new Parquet ``folder``, yielding after each write.

    At each step the folder holds the rows that arrived before that cutoff. A final step adds the remaining rows.
    """
    already_written = lit(False)
    for has_arrived in [
        *(col(arrival_col) < cutoff for cutoff in sorted(map(as_utc, cutoffs))),
        lit(True),
    ]:
        df.filter(has_arrived & ~already_written).write.parquet(folder, "append")
        already_written = has_arrived
        yield
