"""Text output partitioned by a high-cardinality column, such as city.

On a mounted file system, Hadoop without its native library spawns a ``chmod`` process for every folder, file and
checksum, then commits the folders sequentially. That takes far longer than writing a few lines per city. On mounted
file systems, Spark therefore only serializes the rows and each task writes its own files. Others use Spark's writer.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter
from pathlib import Path
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_csv, to_json

from aerostrata.session import task_count
from aerostrata.sources import files

_LINE_SERIALIZERS = {"csv": to_csv, "json": to_json}
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_listing_lock = Lock()


def _write_parts(
    batches: Iterator[pa.RecordBatch], prefix: str, form: str, header: bytes, most: int
) -> Iterator[pa.RecordBatch]:
    """Write one task's part files, up to ``most`` lines each (0 for no limit). A retried task overwrites its files."""
    task_context = TaskContext.get()
    file_numbers = count()
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for value, group in groupby(rows, itemgetter(0)):
        folder = Path(prefix + quote(value or _HIVE_DEFAULT_PARTITION, safe=" +"))
        lines = map(itemgetter(1), group)
        folder.mkdir(exist_ok=True)
        for first_line in lines:
            temp_path = folder / f".{task_context.taskAttemptId()}.draft"
            with temp_path.open("wb") as file:
                file.writelines(
                    chain(
                        (header, first_line), islice(lines, most - 1 if most else None)
                    )
                )
            temp_path.replace(
                folder
                / f"part-{task_context.partitionId():05}-{next(file_numbers):09}.{form}"
            )
    yield from ()


def write_partitioned(
    df: DataFrame,
    partition_col: str,
    folder: str,
    form: str,
    options: Mapping[str, str],
) -> None:
    """Write ``df`` to ``<folder>/<partition_col>=<value>`` as "csv" or "json" part files whose names sort in row order.

    Each Spark partition must be sorted by the string column ``partition_col`` and be deterministic if recomputed.
    ``folder`` must belong to a new version, because a failed write leaves its completed part files behind.
    """
    spark = df.sparkSession
    if not files.is_mounted(spark, folder):
        df.write.save(folder, form, partitionBy=partition_col, **options)
        return
    data_cols = df.drop(partition_col).columns
    line = concat(_LINE_SERIALIZERS[form](struct(*data_cols), options), lit("\n")).cast(
        "binary"
    )
    write = partial(
        _write_parts,
        prefix=f"{files.absolute_path(spark, folder)}/{partition_col}=",
        form=form,
        header=(
            f"{','.join(data_cols)}\n".encode()
            if options.get("header") == "true"
            else b""
        ),
        most=int(options.get("maxRecordsPerFile", 0)),
    )
    files.create_folder(spark, folder)
    df.select(col(partition_col).alias("value"), line.alias("line")).mapInArrow(
        write, "value string"
    ).collect()
    files.create_text(spark, f"{folder}/_SUCCESS", "")


def read_json_lines(
    spark: SparkSession, folders: Sequence[str], schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the JSON Lines files under ``folders``, capping listing parallelism to avoid one task per subfolder."""
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(int(original_parallelism), task_count(spark))
        )
        try:
            return spark.read.schema(schema).options(**options).json(list(folders))
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
