"""Tests for the CSV reader (against Python's csv module) and consolidation. Files are synthetic, many deliberately malformed."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from aerostrata.plans.consolidate import consolidate
from aerostrata.plans.load import Delivery, load_csv
from aerostrata.schemas import CSV_FIELDS
from aerostrata.sources import csv_records
from aerostrata.sources.clean_csv import read_csv_text
from aerostrata.sources.csv_records import read_records, recoded, split_fields
from aerostrata.sources.warehouse import ParquetWarehouse
from tests.builders import write_csv_file, make_csv_row, rows

CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    ",",
    '"',
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "\x85",
    " ",
]
HEADER = ",".join(CSV_FIELDS)


def parse_with_stdlib(text: str) -> list[list[str]]:
    return list(
        filter(None, csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")))
    )


def make_csv_line(timestamp: str = "2024-03-07", abbr: str = "AAA", **overrides) -> str:
    return ",".join(
        make_csv_row(timestamp, abbr, **overrides).get(name, "") for name in CSV_FIELDS
    )


def save(path: Path, text: str) -> str:
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


@pytest.mark.parametrize("longest_stretch", [10, csv_records.LONGEST_STRETCH])
@pytest.mark.parametrize("block_bytes", [7, 64, 2**27])
def test_reader_matches_stdlib_for_mixed_quotes_and_line_endings(
    spark, tmp_path, configure, monkeypatch, block_bytes, longest_stretch
):
    monkeypatch.setattr(csv_records, "LONGEST_STRETCH", longest_stretch)
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    rng = random.Random(block_bytes)
    texts = {
        f"{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([3, 12, 150])))
        for n in range(90)
    }
    texts |= {
        "marked.csv": '﻿"a\nb",c\r"open\n',
        "open.csv": '﻿a,"open',
        "packed.csv.gz": 'a,"b\r\nc"\rd',
    }
    for index, ending in enumerate(["", ",", "\r,", ",\r", ',"open,', ',"open\n']):
        texts |= {
            f"end-{index}{suffix}": f'"a long\rname",b{ending}'
            for suffix in (".csv", ".csv.gz")
        }
    texts["returns.csv"] = '"a\n' + "\r" * 40 + '\nb"\n'
    for name, text in texts.items():
        save(tmp_path / name, text)
    actual = {name: [] for name in texts}
    records_df = read_records(spark, str(tmp_path)).withColumn(
        "fields", split_fields("text")
    )
    for record in sorted(records_df.collect()):
        actual[Path(record.file).name].append(record.fields)
    assert actual == {name: parse_with_stdlib(text) for name, text in texts.items()}


@pytest.mark.parametrize("count", [1_000, 70_000])
def test_rows_appended_with_different_line_endings_are_valid_at_any_file_size(
    spark, tmp_path, count
):
    for name, (eol, appended_eol) in {
        "a.csv": ("\r\n", "\n"),
        "b.csv": ("\n", "\r\n"),
        "c.csv": ("\r", "\r"),
    }.items():
        save(
            tmp_path / name,
            f"{HEADER}{eol}{make_csv_line()}{eol}{eol}   {eol}"
            + f"{make_csv_line()}{appended_eol}" * (count - 1),
        )
    delivery = Delivery.read(spark, str(tmp_path))
    assert (delivery.valid_count, delivery.invalid_count) == (3 * count, 3)


def test_large_file_with_quoted_line_breaks_is_split_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    original_stitched = csv_records._stitched
    partition_sizes = []

    def capture_partition_sizes(lines_df):
        partition_sizes.extend(
            count
            for _, count in lines_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_stitched(lines_df)

    monkeypatch.setattr(csv_records, "_stitched", capture_partition_sizes)
    records = [
        {"aqi": str(n), "ville": 'a "long"\r\nname,\n' * (3000 if n == 777 else 1)}
        for n in range(5000)
    ]
    text_df = read_csv_text(spark, write_csv_file(tmp_path / "one.csv", *records))
    assert [
        row.asDict()
        for row in text_df.orderBy("position").select("aqi", "ville").collect()
    ] == records
    assert len(partition_sizes) > 10 and max(partition_sizes) < sum(partition_sizes) / 5


def test_long_runs_of_cr_terminated_records_are_split_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    monkeypatch.setattr(csv_records, "LONGEST_STRETCH", 1000)
    original_stitched = csv_records._stitched
    partition_stats = []

    def capture_partition_stats(fragments_df):
        size = octet_length("value")
        partition_stats.extend(
            fragments_df.groupBy(spark_partition_id())
            .agg(F.sum(size), F.max(size))
            .collect()
        )
        return original_stitched(fragments_df)

    monkeypatch.setattr(csv_records, "_stitched", capture_partition_stats)
    text = "".join(
        f'{n},"two\rlines",{ending}'
        for ending in ("\r", "\n", "\r")
        for n in range(5000)
    )
    records_df = (
        read_records(spark, save(tmp_path / "appended.csv", text))
        .orderBy("row")
        .select(split_fields("text"))
    )
    assert [fields for (fields,) in records_df.collect()] == parse_with_stdlib(text)
    assert all(
        total_bytes < len(text) / 10 and max_bytes < 20
        for _, total_bytes, max_bytes in partition_stats
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    save(
        tmp_path / "1.csv",
        '\n\r\naqi,"a\nnote",ville,aqi\n0,x,One,1\naqi,"a\nnote",ville,aqi\n',
    )
    save(tmp_path / "2.csv", "ville,co\rTwo,2,extra\rShort")
    text_df = read_csv_text(spark, str(tmp_path), ["ville", "co", "aqi"])
    assert text_df.columns == ["position", "aqi", "ville", "co"]
    expected = [
        ("1", "One", None),
        ("aqi", "ville", None),
        (None, "Two", "2"),
        (None, "Short", None),
    ]
    assert text_df.orderBy("position").drop("position").collect() == expected


def test_unclosed_quote_exceeding_max_record_size_fails_the_job(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD", 1000)
    path = save(tmp_path / "open.csv", 'ville\n"never closed\n' + "next\n" * 500)
    with pytest.raises(
        Exception,
        match="open.csv has a quote that is not closed in the record at byte 6",
    ):
        read_csv_text(spark, path)


def test_consolidation_keeps_last_record_per_key_and_reports_dropped_records(
    spark, tmp_path, quarantine
):
    city_name = 'Le "Port",\r\nhaut\r'
    no_timestamp_line = make_csv_line(timestamp_utc="")
    output_dir = f"{tmp_path}/merged"
    lines = [
        make_csv_line(abbr="B", aqi="1"),
        "",
        "  ",
        make_csv_line(abbr="B", aqi=" 5 ", ville='5" gauge'),
        no_timestamp_line,
        make_csv_line(abbr="A"),
    ]
    older_path = save(tmp_path / "z.csv", "\r".join([HEADER, *lines]))
    revised_rows = [
        make_csv_row("2024-03-07", "A", aqi="x"),
        make_csv_row("2024-03-07", "A", aqi="3", ville=city_name),
    ]
    newer_path = write_csv_file(
        tmp_path / "a.csv", *revised_rows, fields=["note", *CSV_FIELDS[::-1]]
    )
    report = consolidate(
        spark,
        [older_path, f"{tmp_path}/absent.csv", newer_path],
        output_dir,
        quarantine,
    )
    assert (report.read, report.quarantined, report.superseded, report.written) == (
        7,
        3,
        2,
        2,
    )
    assert rows(report.rows, "abbr", "source", "record_no", "copies") == [
        ("A", 2, 2, 2),
        ("B", 0, 3, 2),
    ]
    quarantined = [
        (Path(file).name, *rest) for file, *rest in rows(quarantine.records.read())
    ]
    assert [
        (file, record_no, faults[-13:]) for file, record_no, _, faults in quarantined
    ] == [
        ("a.csv", 1, "aqi"),
        ("z.csv", 2, "timestamp_utc"),
        ("z.csv", 4, "timestamp_utc"),
    ]
    assert [text for _, _, text, _ in quarantined[1:]] == ["  ", no_timestamp_line]
    rerun_report = consolidate(spark, [output_dir], output_dir, quarantine)
    ((header, *written_rows),) = (
        parse_with_stdlib(part.read_bytes().decode())
        for part in Path(rerun_report.location).glob("*.csv")
    )
    assert header == list(CSV_FIELDS)
    assert [(fields[0], fields[8]) for fields in written_rows] == [
        (city_name, "3"),
        ('5" gauge', " 5 "),
    ]


@pytest.mark.parametrize("longest_stretch", [10, csv_records.LONGEST_STRETCH])
def test_invalid_utf8_bytes_are_preserved_in_their_fields(
    spark, tmp_path, configure, monkeypatch, longest_stretch
):
    monkeypatch.setattr(csv_records, "LONGEST_STRETCH", longest_stretch)
    configure("spark.sql.files.maxPartitionBytes", 64)
    configure("spark.sql.files.maxPartitionNum", 8)
    rng = random.Random(1)
    fragments = [
        *map(str.encode, CSV_FRAGMENTS),
        b"\xe9",
        b"\xc3",
        b"\xf0\x9f",
        b"\x85",
    ]
    contents = {
        f"{n}.csv": b"".join(rng.choices(fragments, k=rng.choice([3, 12, 150])))
        for n in range(60)
    }
    contents["open.csv"] = b'a,"caf\xe9'
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual = {name: [] for name in contents}
    records_df = read_records(spark, str(tmp_path)).withColumn(
        "fields", split_fields("text").cast("array<binary>")
    )
    for record in sorted(records_df.collect()):
        actual[Path(record.file).name].append(
            [field.decode("latin-1") for field in record.fields]
        )
    assert actual == {
        name: parse_with_stdlib(content.decode("latin-1"))
        for name, content in contents.items()
    }


@pytest.fixture
def two_encodings(tmp_path) -> str:
    """Write a CSV with UTF-8 rows, a cp1252 row as appended by a spreadsheet, and a row invalid in both encodings."""
    utf8_rows = "\n".join(
        [
            HEADER,
            make_csv_line(abbr="A", ville="Nîmes"),
            make_csv_line(abbr="B", ville="Lost �"),
            "",
        ]
    ).encode()
    cp1252_row = f"{make_csv_line(abbr='C', ville='Vandœuvre')}\r\n".encode("cp1252")
    (tmp_path / "mixed.csv").write_bytes(
        utf8_rows + cp1252_row + make_csv_line(abbr="D", pays="\x81").encode("latin-1")
    )
    return f"{tmp_path}/mixed.csv"


def test_non_utf8_names_are_quarantined_and_not_loaded(
    spark, folder, two_encodings, quarantine
):
    warehouse = ParquetWarehouse(spark, f"{folder}/warehouse")
    load_csv(warehouse, two_encodings, quarantine)
    assert rows(warehouse.cities.read(), "abbr", "ville") == [
        ("A", "Nîmes"),
        ("B", "Lost �"),
    ]
    assert rows(quarantine.rows.read(), "ville", "faults") == [
        ("City D", "pays"),
        ("Vand�uvre", "ville"),
    ]


def test_consolidation_uses_fallback_encoding_only_for_non_utf8_records(
    spark, folder, two_encodings, quarantine
):
    report = consolidate(
        spark,
        [two_encodings],
        f"{folder}/merged",
        quarantine,
        fallback_encoding="cp1252",
    )
    merged_df = read_csv_text(spark, report.location)
    assert rows(merged_df, "abbr", "ville") == [
        ("A", "Nîmes"),
        ("B", "Lost �"),
        ("C", "Vandœuvre"),
    ]
    assert rows(quarantine.records.read(), "text", "faults") == [
        (make_csv_line(abbr="D", pays="�"), "pays")
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp500"])
def test_fallback_encoding_must_be_single_byte_and_ascii_compatible(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        recoded("text", encoding)


@pytest.mark.parametrize(
    "name", ["copy [1].csv", "copy {1}.csv", "copy *.csv", "copy [.csv"]
)
def test_glob_characters_in_file_names_are_treated_literally(spark, tmp_path, name):
    save(tmp_path / "copy 1.csv", "ville\nanother\n")
    path = save(tmp_path / name, 'ville\n"this\none"\n')
    assert rows(read_csv_text(spark, path), "ville") == [("this\none",)]


def test_hidden_file_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_incoming").mkdir()
    hidden_path, _ = (
        save(tmp_path / "_incoming" / name, f"ville\n{name}\n")
        for name in ("_new.csv", "new.csv")
    )
    with pytest.raises(ValueError, match="_new.csv"):
        read_csv_text(spark, hidden_path)
    assert rows(read_csv_text(spark, f"{tmp_path}/_incoming"), "ville") == [
        ("new.csv",)
    ]
