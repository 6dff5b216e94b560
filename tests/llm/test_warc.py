"""Tests for WARC I/O and the archive. All records, including the corrupt ones, are synthetic."""

import base64
import email
import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from aerostrata.frames import literal_frame
from aerostrata.llm import warc
from aerostrata.llm.archive import Archive
from aerostrata.sources import files
from tests.llm.corpus import TABLE_SCHEMAS, add_conflicting_columns, generate_text

RECORD_SCHEMA = "warc_header binary, http_header binary, payload binary"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nX-Odd:  caf\xe9\r\n\r\n"


def make_record(
    record_id: int, payload: bytes, warc_type: bytes = b"response"
) -> tuple[bytes, bytes, bytes]:
    http = HTTP_HEADER if warc_type == b"response" else b""
    content_type = b"application/http" if http else b"text/plain"
    header = b"WARC/1.0\r\nwarc-type: %b\r\nWARC-Record-ID: <urn:made-up:%d>\r\ncontent-type:\t%b\r\ncontent-length: %d"
    return (
        header % (warc_type, record_id, content_type, len(http + payload))
        + b"\r\n\r\n",
        http,
        payload,
    )


def serialize_records(records: list[tuple]) -> bytes:
    return b"".join(b"".join(parts) + b"\r\n\r\n" for parts in records)


def collect_record_parts(records_df) -> Counter:
    return Counter(map(tuple, records_df.select(*warc.RECORD_PARTS).collect()))


@pytest.fixture
def originals() -> list[tuple]:
    random_bytes = random.Random(0).randbytes(70_000)
    nested_warc = serialize_records([make_record(0, b"inner")])
    payloads = [
        b"",
        b"\r\n",
        b"\r\n\r\n\r",
        random_bytes,
        random_bytes,
        nested_warc,
        b"\x00\xff",
    ]
    responses = [make_record(n, payload) for n, payload in enumerate(payloads)]
    return [
        *responses,
        responses[3],
        make_record(20, random_bytes, b"resource"),
        make_record(21, b"", b"warcinfo"),
    ]


def test_warc_round_trip_is_lossless_with_one_gzip_member_per_record(
    spark, folder, originals
):
    originals.append(make_record(30, b"x" * 2**24))
    warc.write_warc(literal_frame(spark, originals, RECORD_SCHEMA), f"{folder}/out")
    assert collect_record_parts(warc.read_warc(spark, f"{folder}/out")) == Counter(
        originals
    )
    members = []
    for path in Path(folder, "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
    assert Counter(filter(None, members)) == Counter(
        serialize_records([parts]) for parts in originals
    )


def test_reads_third_party_files_with_record_offsets(
    spark, folder, originals, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    content = serialize_records(originals)
    for name, data in {
        "a.warc": content,
        "b.warc.gz": gzip.compress(content),
        "c.warc": b"",
        "d.txt": b"x",
    }.items():
        Path(folder, name).write_bytes(data)
    records_df = warc.read_warc(spark, folder)
    assert collect_record_parts(records_df) == Counter(originals * 2)
    assert all(
        content.startswith(row.warc_header, row.offset) for row in records_df.collect()
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data[:-9], "ends within"),
        (lambda data: b"?" + data, "no WARC header"),
        (lambda data: data.replace(b"payload", b"longer payload"), "wrong length"),
    ],
)
def test_corrupt_file_error_includes_file_name(spark, folder, damage, complaint):
    Path(folder, "bad.warc").write_bytes(
        damage(serialize_records([make_record(1, b"payload")]))
    )
    with pytest.raises(Exception, match=f"bad.warc.*{complaint}"):
        warc.read_warc(spark, folder).collect()


def test_archive_deduplicates_payloads_and_restores_records_losslessly(
    spark, folder, originals
):
    archive = Archive(spark, f"{folder}/the crawl's archive")
    for crawl in (originals[:4], [*originals[4:], (None, None, None)]):
        archive.store(literal_frame(spark, crawl, RECORD_SCHEMA))
    assert not spark.catalog.listTables(pattern="warc*")
    assert archive.payloads().count() == len({payload for *_, payload in originals})
    assert collect_record_parts(archive.records()) == Counter(
        [*originals, (b"", b"", b"")]
    )


@pytest.mark.parametrize(
    "spoiled", [[], [(hashlib.sha256(b"payload").digest(), b"rotten")]]
)
def test_missing_or_corrupt_payload_raises(spark, folder, spoiled, monkeypatch):
    archive = Archive(spark, folder)
    archive.store(literal_frame(spark, [make_record(1, b"payload")], RECORD_SCHEMA))
    payloads_df = literal_frame(spark, spoiled, "payload_sha256 binary, payload binary")
    monkeypatch.setattr(Archive, "payloads", lambda _: payloads_df)
    with pytest.raises(Exception, match="lost or damaged"):
        archive.records().collect()


def test_deduplication_converts_only_responses_to_valid_revisit_records(
    spark, folder, originals
):
    archive = Archive(spark, folder)
    archive.store(
        literal_frame(spark, originals, RECORD_SCHEMA).selectExpr(
            "*", "1 AS _own", "2 AS responses"
        )
    )
    warc.write_warc(archive.deduplicated(), f"{folder}/warc")
    written = collect_record_parts(warc.read_warc(spark, f"{folder}/warc"))
    assert Counter(originals) - written == Counter([originals[3], originals[4]])
    for header, http, payload in written - Counter(originals):
        assert (http, payload) == (HTTP_HEADER, b"") and header.lower().count(
            b"warc-type"
        ) == 1
        assert (
            b"\r\nWARC-Type: revisit\r\n" in header
            and b"\r\nWARC-Refers-To: <urn:made-up:3>\r\n" in header
        )
    assert written.total() == len(originals)


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, folder):
    long_html = "é" * 1_000_000
    injection_url = "http://a.invalid/\r\nPage-ID: 99\r\n\r\n"
    rows = [
        (10, injection_url, long_html),
        (9, None, long_html),
        (None, "", long_html),
        (4, "u", None),
        (5, "u", ""),
        *[(6, "u", "x")] * 2,
    ]
    pages_df = add_conflicting_columns(
        literal_frame(spark, rows, TABLE_SCHEMAS["pages"]), "uri", "sha1"
    )
    archive = Archive(spark, folder)
    archive.store(
        warc.build_response_records(pages_df, datetime(2024, 1, 1, tzinfo=UTC))
    )
    warc.write_warc(archive.deduplicated(["page_id"]), f"{folder}/warc")

    def index_row(
        page_id: int | None, html: str, refers_to: int | None = None
    ) -> tuple:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    expected = [
        index_row(9, long_html),
        index_row(10, long_html, 9),
        index_row(None, long_html, 9),
        index_row(4, ""),
        index_row(5, "", 4),
    ]
    index_df = warc.build_payload_index(warc.read_warc(spark, f"{folder}/warc"))
    assert Counter(map(tuple, index_df.collect())) == Counter(
        [*expected, index_row(6, "x"), index_row(6, "x", 6)]
    )


def test_archive_preserves_extra_columns_with_conflicting_names(spark, folder):
    pages_df = literal_frame(
        spark, [(1, "x://a/", "same"), (2, "x://b/", "same")], TABLE_SCHEMAS["pages"]
    )
    records_df = warc.build_response_records(pages_df, datetime(2024, 1, 1, tzinfo=UTC))
    archive = Archive(spark, folder)
    extra_columns = dict.fromkeys(
        ["_metadata", "_own", "_first", "_place", "responses", "known"], lit("extra")
    )
    extra_columns |= dict.fromkeys(
        ["payload_sha256", "_payload_sha256", "_salts"], lit("extra")
    )
    archive.store(records_df.withColumns(extra_columns))
    rows = sorted(
        archive.deduplicated(["page_id"]).collect(), key=lambda row: row.page_id
    )
    assert [row.payload for row in rows] == [b"same", b""]
    assert all(row[name] == "extra" for row in rows for name in extra_columns)


def test_store_is_idempotent_for_replayed_and_interrupted_batches(
    spark, folder, originals, stop_at
):
    archive = Archive(spark, folder, buckets=3)
    records_df = literal_frame(spark, originals, RECORD_SCHEMA)
    archive.store(records_df.limit(0), "crawl/0")
    assert archive.deduplicated().isEmpty()
    stop_at(files, "move")
    with pytest.raises(InterruptedError):
        archive.store(records_df, "crawl/1")
    for _ in range(2):
        archive.store(records_df, "crawl/1")
    assert collect_record_parts(archive.records()) == Counter(originals)


def test_write_interrupted_during_rename_leaves_no_visible_output(
    spark, folder, originals, stop_at
):
    records_df = literal_frame(spark, originals, RECORD_SCHEMA)
    stop_at(files, "move")
    with pytest.raises(InterruptedError):
        warc.write_warc(records_df, f"{folder}/out")
    assert not Path(folder, "out").exists()
    warc.write_warc(records_df, f"{folder}/out")
    assert collect_record_parts(warc.read_warc(spark, folder)) == Counter(originals)


def test_restore_avoids_partition_skew_when_half_the_records_are_requests(
    spark, folder, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    crawl = [
        make_record(n, b"", b"request") if n % 2 else make_record(n, b"page %d" % n)
        for n in range(80_000)
    ]
    archive = Archive(spark, folder)
    archive.store(literal_frame(spark, crawl, RECORD_SCHEMA))
    restored = (
        archive.deduplicated()
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pydict()
    )
    assert Counter(
        zip(*(restored[part] for part in warc.RECORD_PARTS), strict=True)
    ) == Counter(crawl)
    partition_sizes = sorted(Counter(restored["task"]).values())
    assert partition_sizes[-1] <= 2 * partition_sizes[len(partition_sizes) // 2]


def test_independent_parser_reads_every_written_page(spark, folder):
    pages = [
        (
            n,
            f"http://made-up.invalid/{n}",
            generate_text(n % 7, n % 7 * 50) if n % 9 else None,
        )
        for n in range(1, 8000)
    ]
    archive = Archive(spark, folder)
    archive.store(
        warc.build_response_records(
            literal_frame(spark, pages, TABLE_SCHEMAS["pages"]),
            datetime(2024, 1, 1, tzinfo=UTC),
        )
    )
    warc.write_warc(archive.deduplicated(["page_id"]), f"{folder}/warc")
    records_by_id = {}
    for path in Path(folder, "warc").glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = email.message_from_bytes(
                    b"".join(iter(stream.readline, b"\r\n"))
                )
                block = stream.read(int(headers["Content-Length"]))
                records_by_id[headers["WARC-Record-ID"]] = (
                    headers,
                    block.partition(b"\r\n\r\n")[2],
                )
                assert stream.read(4) == b"\r\n\r\n"
    actual = [
        (
            int(headers["Page-ID"]),
            headers["WARC-Target-URI"],
            payload.decode(),
            int(canonical_headers["Page-ID"]),
        )
        for record_id, (headers, _) in records_by_id.items()
        for canonical_headers, payload in [
            records_by_id[headers.get("WARC-Refers-To", record_id)]
        ]
    ]
    canonical_ids = {html or "": page_id for page_id, _, html in reversed(pages)}
    assert sorted(actual) == [
        (page_id, url, html or "", canonical_ids[html or ""])
        for page_id, url, html in pages
    ]
