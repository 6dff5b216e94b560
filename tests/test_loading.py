"""The loaders, on a warehouse in Parquet and on one in an embedded SQL database."""

from datetime import date
from pathlib import Path

import pytest
from aerostrata.operators.bloom import probable_matches
from aerostrata.plans.load import (
    Conflicts,
    Delivery,
    LoadRefused,
    load_csv,
    load_strict,
)
from aerostrata.schemas import READINGS_SCHEMA
from aerostrata.sources import warehouse as warehouses
from aerostrata.sources.warehouse import ParquetWarehouse
from tests.builders import (
    write_csv_file,
    make_csv_row,
    make_entry,
    reading,
    rows,
    make_star,
)


@pytest.fixture
def parquet(spark, folder):
    return ParquetWarehouse(spark, f"{folder}/warehouse")


@pytest.fixture(params=["parquet", "sql"])
def warehouse(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def first(tmp_path):
    early = make_csv_row("2024-03-07 06:00:00", "B", aqi="5", co="0")
    late = make_csv_row("2024-03-07 06:00:04", "B", aqi="1")
    return write_csv_file(
        tmp_path / "first.csv",
        early,
        late,
        make_csv_row("2024-03-07 07:00", "B", aqi=""),
    )


@pytest.fixture
def second(tmp_path):
    revised = make_csv_row("2024-03-07 06:00", "B", aqi="4", ville="Renamed")
    return write_csv_file(
        tmp_path / "second.csv",
        revised,
        make_csv_row("2024-03-02 05:00", "A", ville='L\'Île "𝔘"; --'),
    )


def facts(warehouse) -> list[tuple]:
    named = warehouse.star().named_facts("ville")
    return rows(
        named, "fait_id", "ville_id", "date_id", "ville", "heure_utc", "aqi", "co"
    )


def list_paths(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_a_strict_load_names_its_conflicts_and_writes_nothing(
    spark, parquet, first, second, folder
):
    load_strict(parquet, Delivery.read(spark, second))
    before = list_paths(folder)
    with pytest.raises(
        LoadRefused, match="1 invalid rows, 1 duplicate facts, 1 known cities"
    ) as refusal:
        load_strict(parquet, Delivery.read(spark, first))
    assert (
        refusal.value.conflicts == Conflicts(1, 1, 1, 1, 1)
        and list_paths(folder) == before
    )
    assert (
        load_strict(parquet, Delivery.read(spark, second), reset=True).facts.total == 2
    )


@pytest.mark.parametrize(
    ("legacy", "weekday"), [(False, (6, "samedi")), (True, (5, "vendredi"))]
)
def test_a_new_date_gets_its_calendar_attributes(
    spark, folder, tmp_path, quarantine, legacy, weekday
):
    warehouse = ParquetWarehouse(spark, f"{folder}/warehouse", legacy_weekdays=legacy)
    load_csv(
        warehouse,
        write_csv_file(tmp_path / "clean.csv", make_csv_row("2026-08-01")),
        quarantine,
    )
    assert rows(warehouse.dates.read()) == [
        (1, date(2026, 8, 1), 1, 8, 3, 2026, *weekday, "aout")
    ]


@pytest.mark.parametrize(
    ("most_words", "strangers"), [(2**19, 0.01), (64, 0.3), (8, 1)]
)
def test_a_bloom_filter_loses_no_match_and_keeps_to_its_size(
    spark, most_words, strangers
):
    stored = spark.range(100_000).selectExpr("id", "id % 7 AS a", "id div 7 AS b")
    kept = probable_matches(
        stored, stored.filter("id % 100 = 0"), ["a", "b"], 1000, most_words
    )
    matches, others = kept.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 > 0)"
    ).first()
    assert matches == 1000 and strangers / 5 < others / 99_000 <= strangers
    with pytest.raises(TypeError):
        probable_matches(stored, stored.selectExpr("int(a) AS a"), ["a"], 7)


def test_a_small_late_batch_meets_few_of_the_facts_of_its_date(
    parquet, quarantine, tmp_path, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    day = [
        make_csv_row(f"2024-03-07 {hour:02}:00", f"C{n}")
        for n in range(200)
        for hour in range(24)
    ]
    load_csv(parquet, write_csv_file(tmp_path / "day.csv", *day[1:]), quarantine)
    joined = []

    def recording(*arguments):
        joined.append(probable_matches(*arguments))
        return joined[-1]

    monkeypatch.setattr(warehouses, "probable_matches", recording)
    assert load_csv(
        parquet, write_csv_file(tmp_path / "late.csv", *day[:20]), quarantine
    ).facts[1:] == (20, 1, 4800)
    assert 19 <= joined[0].count() < 80


@pytest.fixture
def stored(spark, folder):
    """A warehouse with its own ids, a city that no database takes, and one without facts."""
    known = [
        reading(f"2024-03-0{day} 06:00", code, aqi=day)
        for day in (7, 1, 2)
        for code in ("C", "B", "TOOLONG")
    ]
    star = make_star(spark, [*known, reading("2024-03-07", "IDLE")])
    source = ParquetWarehouse(spark, f"{folder}/stored")
    tables = (star.cities, star.dates, star.times, star.facts.filter("heure_id = 1"))
    for table, content in zip(source.tables, tables, strict=True):
        table.replace(content)
    return source
