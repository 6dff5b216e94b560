"""Tests for column expressions on individual values. The malformed documents and fields are synthetic."""

import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise, product

from hypothesis import given, strategies
from pyspark.sql.functions import col, lit

from aerostrata.frames import literal_frame
from aerostrata.functions import documents, times
from aerostrata.functions.measures import rounded_ratio
from aerostrata.operators.flatten import cast_csv_rows
from aerostrata.schemas import CSV_TEXT_SCHEMA
from tests.builders import make_csv_row, make_df, rows, utc


def evaluate(spark, values, data_type, expression) -> list:
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    df = literal_frame(spark, enumerate(values), f"n int, x {data_type}")
    return df.orderBy("n").select(expression).toArrow().column(0).to_pylist()


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"list": "anything"}']
    invalid = [
        None,
        "",
        "null",
        "3",
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{} x",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{}],"x":[1', '{}],"parts":[{},{}', "{},{}]}"]
    assert evaluate(
        spark, valid + invalid, "string", documents.is_json_object("x")
    ) == [True] * 3 + [False] * len(invalid)


def test_parse_document_requires_known_fields_to_match_schema(spark):
    valid_docs = [
        {},
        {"list": None, "_meta": None, "other": [1]},
        {
            "list": [None, {}, {"dt": 0, "components": {"co": 1, "radon": "x"}}],
            "_meta": {"ville": None},
        },
    ]
    invalid_docs = [
        {"list": {}},
        {"list": [3]},
        {"list": [{"dt": "1"}]},
        {"list": [{"dt": 1.5}]},
        {"list": [{"dt": -1}]},
        {"list": [{"dt": 10**15}]},
        {"list": [{"main": {"aqi": 2**31}}]},
        {"list": [{"main": []}]},
        {"list": [{"components": {"co": "1.5"}}]},
        {"list": [{"components": {"co": "NaN"}}]},
        {"list": [{"components": {"co": ""}}]},
        {"_meta": {"abbr": 7}},
        {"_meta": {"plage_fin": {}}},
        {"coord": {"lat": True}},
    ]
    bodies = map(json.dumps, valid_docs + invalid_docs)
    is_parsed = evaluate(
        spark, bodies, "string", documents.parse_document("x").isNotNull()
    )
    assert is_parsed == [True] * len(valid_docs) + [False] * len(invalid_docs)


def test_with_envelope_adds_or_replaces_metadata(spark):
    bodies = ["{}", "{ }\r\n", '{"list": [{"a": "}"}]} ', '{"_meta": {"abbr": "old"}}']
    wrapped = evaluate(
        spark, bodies, "string", documents.with_envelope(col("x"), lit('{"abbr": "é"}'))
    )
    assert list(map(json.loads, wrapped)) == [
        json.loads(body) | {"_meta": {"abbr": "é"}} for body in bodies
    ]
    assert (
        evaluate(spark, wrapped, "string", documents.parse_document("x")["abbr"])
        == ["é"] * 4
    )


def test_numeric_casts_accept_only_well_formed_in_range_values(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" 1.e-+", repeat=length)
    ]
    texts += [
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
        "1e999",
        "32767",
        "32768",
        "-32768",
        "1E2",
        "007",
    ]
    records = [
        make_csv_row("2024-03-07", co=text, aqi=text) | {"n": n}
        for n, text in enumerate(texts)
    ]

    def parse_double(text: str) -> float | None:
        well_formed = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if well_formed and math.isfinite(float(text)) else None

    def parse_smallint(text: str) -> int | None:
        return (
            int(text)
            if re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
            and -32768 <= int(text) < 32768
            else None
        )

    typed_df = cast_csv_rows(make_df(spark, records, f"n int, {CSV_TEXT_SCHEMA}"))
    assert rows(typed_df, "n", "co", "aqi") == [
        (n, parse_double(text), parse_smallint(text)) for n, text in enumerate(texts)
    ]


def test_invalid_fields_are_listed_in_schema_order_and_empty_pollutants_are_valid(
    spark,
):
    invalid_row = make_csv_row(
        "2024-03-07", nh3="x", date_utc="2023-02-29", ville="v" * 101, heure_utc="24:00"
    )
    typed_df = cast_csv_rows(
        make_df(
            spark,
            [invalid_row, make_csv_row("2024-03-07", co="", no="0", timestamp_utc="?")],
            CSV_TEXT_SCHEMA,
        )
    )
    assert rows(typed_df, "faults", "no") == [
        ("", 0.0),
        ("ville,date_utc,heure_utc,nh3", None),
    ]


def test_timestamps_are_formatted_in_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime.fromtimestamp(second, UTC)
        for second in (0, 1_709_251_199, 1_709_251_200, 253_402_300_799)
    ]
    assert evaluate(spark, timestamps, "timestamp", times.iso_instant("x")) == [
        f"{ts:%FT%TZ}" for ts in timestamps
    ]


def test_day_part_changes_every_six_hours(spark):
    day_parts = evaluate(spark, [5, 6, 11, 12, 17, 18], "int", times.day_part(col("x")))
    assert day_parts == ["nuit", "matin", "matin", "apres-midi", "apres-midi", "soiree"]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    totals = range(-1010, 1011)
    expected = [
        float((Decimal(total) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total in totals
    ]
    assert (
        evaluate(spark, totals, "bigint", rounded_ratio(col("x"), lit(1000), 2))
        == expected
    )


def test_latest_range_is_full_previous_month_on_first_day_of_month():
    assert times.month_ranges(date(2024, 3, 1), 1) == [
        (utc("2024-02-01"), utc("2024-02-29 23:59:59"))
    ]
    assert times.month_ranges(date(2024, 3, 1), 0) == []


@given(strategies.dates(date(2000, 1, 1), date(2100, 1, 1)), strategies.integers(1, 40))
def test_month_ranges_are_contiguous_through_end_of_previous_day(as_of, months):
    ranges = times.month_ranges(as_of, months)
    one_second = timedelta(seconds=1)
    assert len(ranges) == months and ranges[-1].end + one_second == utc(str(as_of))
    assert all(start == utc(f"{end:%Y-%m}-01") for start, end in ranges)
    assert all(
        earlier.end + one_second == later.start for earlier, later in pairwise(ranges)
    )
