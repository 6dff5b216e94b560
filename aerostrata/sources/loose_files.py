"""List and read externally written raw files, ``<folder>/<city>/*.json``, on the executors.

Spark's built-in readers collect the full listing on the driver, skip zero-byte files, and never reprocess a path
when streaming. Tasks therefore list the folders through Arrow file systems and store the result as a manifest table.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, try_validate_utf8

from aerostrata.frames import empty_frame, store
from aerostrata.session import task_count
from aerostrata.sources import files

MANIFEST_SCHEMA = "landing_id bigint, doc_path string, landed_at timestamp, size bigint"

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_LIST_BATCH_SIZE = 10_000
_READ_BATCH_SIZE = 64
_MAX_OPEN_FILES = 8


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    path = files.absolute_path(spark, folder)
    scheme, _, host = (
        files.qualified_path(spark, folder).removesuffix(path).partition(":")
    )
    return f"{_SCHEME_ALIASES.get(scheme, scheme)}:{host or '//'}{quote(path)}"


def _list_visible_entries(
    system: fs.FileSystem, folder: str, file_type: fs.FileType
) -> list[fs.FileInfo]:
    entries = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if entry.type == file_type and not entry.base_name.startswith(("_", "."))
    ]


def _list_cities(address: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry_batch in batched(
        _list_visible_entries(*fs.FileSystem.from_uri(address), fs.FileType.Directory),
        _LIST_BATCH_SIZE,
    ):
        yield pa.record_batch({"city": [entry.base_name for entry in entry_batch]})


def _list_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(address)
    entries = (
        {
            "doc_path": f"{city}/{entry.base_name}",
            "size": entry.size,
            "modified": entry.mtime_ns,
        }
        for batch in batches
        for city in batch["city"].to_pylist()
        for entry in _list_visible_entries(
            filesystem, f"{root}/{city}", fs.FileType.File
        )
        if entry.extension == "json"
    )
    for entry_batch in batched(entries, _LIST_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(entry_batch)


def _read_bytes(system: fs.FileSystem, root: str, doc_path: str) -> bytes | None:
    try:
        with system.open_input_stream(f"{root}/{doc_path}") as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of ``folder`` with each file's path, modification time and size (see ``MANIFEST_SCHEMA``).

    ``landing_id`` is a hash of these three values, so a rewritten file gets a new ID. Unlike the IDs of logged
    landings, it is always negative. A missing folder yields an empty manifest.
    """
    if not files.has_visible_entry(spark, folder):
        return empty_frame(spark, MANIFEST_SCHEMA)
    uri = _resolve_uri(spark, folder)
    cities = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_cities, uri), "city string"
    )
    repartitioned = cities.repartition(task_count(spark), "city")
    listing = repartitioned.mapInArrow(
        partial(_list_files, uri), "doc_path string, size bigint, modified bigint"
    )
    manifest = listing.selectExpr(
        "xxhash64(doc_path, size, modified) | shiftleft(1L, 63) AS landing_id",
        "doc_path",
        "timestamp_micros(modified div 1000) AS landed_at",
        "size",
    )
    return store(manifest, "manifest")


def read_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files in ``manifest`` as landings, repartitioned by path. Files are opened only if ``body`` is needed.

    The body is empty for a zero-byte file, and null for a file that is not valid UTF-8 or no longer exists.
    """
    spark = manifest.sparkSession
    uri = _resolve_uri(spark, folder)

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_file = partial(_read_bytes, *fs.FileSystem.from_uri(uri))
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            for paths in batches:
                for path_batch in batched(paths.to_pylist(), _READ_BATCH_SIZE):
                    yield pa.array(pool.map(read_file, path_batch), pa.binary())

    body = try_validate_utf8(
        arrow_udf(read_contents, "binary")("doc_path").cast("string")
    )
    repartitioned = manifest.repartition(task_count(spark), "doc_path")
    return repartitioned.select(
        "landing_id", "doc_path", "landed_at", body.alias("body")
    )
