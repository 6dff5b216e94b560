"""Read and write WARC (ISO 28500) files as DataFrames with one row per record.

Each record is stored in three binary columns that concatenate to its exact bytes: ``warc_header`` and
``http_header``, each including its terminating blank line, and ``payload``. Records without an HTTP message
have an empty ``http_header``.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    transform,
    translate,
)

from aerostrata.llm.tables import releasing_shuffles, materialize
from aerostrata.llm.texts import (
    as_bytes,
    limit_arrow_batch_size,
    apply_text_udf,
    iter_chunk_slices,
)
from aerostrata.session import task_count
from aerostrata.sources import files

RECORD_PARTS = ("warc_header", "http_header", "payload")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = (
    "file string, offset bigint, warc_header binary, http_header binary, payload binary"
)
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def header_field(name: str) -> Column:
    """Extract a field's value from ``warc_header``, or null if it is missing or empty."""
    value = regexp_extract(
        col("warc_header").cast("string"), rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1
    )
    return nullif(value, lit(""))


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the format used in WARC headers."""
    hex_groups = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _format_header_lines(fields: dict[str, Column | str]) -> Column:
    """Format one header line per field, skipping null values."""
    lines = (
        concat(lit(f"{name}: "), lit(value), lit("\r\n"))
        for name, value in fields.items()
    )
    return concat_ws("", *lines)


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    return concat(
        lit(f"{start_line}\r\n"), _format_header_lines(fields), lit("\r\n")
    ).cast("binary")


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row of ``page_id``, ``url`` and ``html``, keeping ``page_id``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Non-null ids go in the ``Page-ID`` field.
    Line breaks in URLs are percent-encoded, and missing URLs default to ``about:blank``. Record ids are derived
    from the content, so duplicate rows produce identical records. Other columns are ignored, and empty input
    returns no records.
    """
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    uri = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    payloads = pages.select(
        "page_id",
        uri.alias("uri"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    responses = payloads.withColumns(
        {
            "sha1": sha1_base32(col("payload")),
            "http_header": _build_header("HTTP/1.1 200 OK", http_fields),
        }
    )
    record_hash = md5(concat_ws("\n", "page_id", "uri", "sha1", date))
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("http_header") + length("payload"),
    }
    return responses.withColumn(
        "warc_header", _build_header("WARC/1.1", fields)
    ).select("page_id", *RECORD_PARTS)


def build_revisit_header(record_id: Column, target_uri: Column, date: Column) -> Column:
    """Rewrite a response's ``warc_header`` as a revisit header that references another response's payload."""
    stale_lines_pattern = (
        r"(?i)(?<=\r\n)(?:(?:WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*)?\r\n"
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": target_uri,
        "WARC-Refers-To-Date": date,
        "Content-Length": length("http_header"),
    }
    retained_lines = regexp_replace(
        col("warc_header").cast("string"), stale_lines_pattern, ""
    )
    return concat(retained_lines, _format_header_lines(fields), lit("\r\n")).cast(
        "binary"
    )


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member, omitting the final zero byte.

    Spark's text writer restores that byte as the line separator. A member ends with the high byte of its
    uncompressed size, so an empty member is appended if that byte is nonzero.
    """
    compressed = (
        gzip.compress(record, compresslevel=4, mtime=0) for record in as_bytes(records)
    )
    zero_terminated = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in compressed
    )
    return pa.array([member[:-1] for member in zero_terminated], pa.binary())


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` to a new directory of ``.warc.gz`` files, one per task, with one gzip member per record.

    Spark's built-in writer commits the files, so any file system works and task retries leave no partial output.
    Files are renamed in a hidden staging directory next to ``path``, which is then published atomically.
    """
    spark, (parent, _, name) = records.sparkSession, files.qualified_path(
        records.sparkSession, path
    ).rpartition("/")
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_dir = f"{parent}/.{name}-{uuid.uuid4().hex}"
    members = apply_text_udf(
        _to_gzip_members, "binary", concat(*RECORD_PARTS, lit(_BLANK_LINE))
    )
    with releasing_shuffles(spark):
        records.select(members.cast("string")).write.text(
            staging_dir, compression="none", lineSep="\0"
        )
    for part_file in files.list_names(spark, staging_dir):
        if part_file.endswith(".txt"):
            files.move(
                spark,
                f"{staging_dir}/{part_file}",
                f"{staging_dir}/{part_file.removesuffix('.txt')}.warc.gz",
            )
    files.move(spark, staging_dir, path)


def _parse_records(
    file: str, chunks: Iterable[bytes]
) -> Iterator[tuple[str, int, bytes, bytes, bytes]]:
    """The ``_FOUND`` of each record of a file that comes in ``chunks``. Only ``Content-Length`` says where one ends."""
    buffer, offset = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while (separator_pos := buffer.find(_BLANK_LINE)) > 0:
            header = bytes(buffer[: separator_pos + len(_BLANK_LINE)])
            length_match = _CONTENT_LENGTH.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"{file} has no WARC header at byte {offset}")
            end = len(header) + int(length_match[1])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, end):
                raise ValueError(
                    f"{file} has a record of the wrong length at byte {offset}"
                )
            block = bytes(buffer[len(header) : end])
            http_header, separator, payload = (
                block.partition(_BLANK_LINE)
                if _HTTP_CONTENT_TYPE.search(header)
                else (b"", b"", block)
            )
            yield file, offset, header, http_header + separator, payload
            del buffer[: end + len(_BLANK_LINE)]
            offset += end + len(_BLANK_LINE)
    if buffer.strip():
        raise ValueError(f"{file} ends within the record at byte {offset}")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["chunk"])
    )
    chunks = (
        row
        for rows in slices
        for row in zip(rows["file"].to_pylist(), as_bytes(rows["chunk"]), strict=True)
    )
    for file, rows in groupby(chunks, itemgetter(0)):
        for _, records in groupby(
            _parse_records(file, map(itemgetter(1), rows)),
            lambda record: record[1] // _BATCH_BYTES,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*records, strict=True)],
                ["file", "offset", *RECORD_PARTS],
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc.gz`` and ``.warc`` records under ``path``, with their ``file`` and uncompressed ``offset``.

    Each file is streamed through a single task, regardless of size. Spark splits uncompressed files at
    arbitrary offsets, so their lines are first regrouped with a shuffle. A corrupt file fails the job with
    an error that names it. Empty directories and files produce no records.
    """
    limit_arrow_batch_size(spark)
    file = col("_metadata.file_path").alias("file")
    gzip_lines = spark.read.text(
        path,
        lineSep=_BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    gzip_chunks = gzip_lines.select(
        file, concat(col("value").cast("binary"), lit(_BLANK_LINE)).alias("chunk")
    )
    plain_lines = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    plain_chunks = plain_lines.select(
        file, position, concat(col("value").cast("binary"), lit(b"\n"))
    )
    sorted_chunks = (
        plain_chunks.repartition(task_count(spark), "file")
        .sortWithinPartitions("file", "place")
        .drop("place")
    )
    return gzip_chunks.mapInArrow(_parse_batches, _RECORD_SCHEMA).union(
        sorted_chunks.toDF("file", "chunk").mapInArrow(_parse_batches, _RECORD_SCHEMA)
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page record.

    Size and digest are computed from the payload, not read from the header. A revisit inherits them from the
    response it references, and ``refers_to`` is that response's page id. All three are null if the response
    is missing from ``records``.
    """
    metadata = records.select(
        header_field("Page-ID").cast("bigint").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        coalesce(header_field("WARC-Refers-To"), header_field("WARC-Record-ID")).alias(
            "holder"
        ),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(col("payload")).alias("payload_digest"),
    )
    entries = materialize(metadata, "warc-index")
    responses = entries.filter("record_type = 'response'")
    payload_lookup = responses.selectExpr(
        "holder", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = entries.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved = revisits.join(payload_lookup, "holder", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
