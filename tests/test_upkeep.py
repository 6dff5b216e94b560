"""Tests that maintenance jobs that update tables in place are restartable and idempotent."""

import pytest

from aerostrata.plans.load import load_csv
from aerostrata.plans.maintenance import (
    CoverageSketches,
    DailySummary,
    apply_revisions,
    correct_weekdays,
)
from aerostrata.queries.quality import approx_distinct_coverage
from aerostrata.schemas import READINGS_SCHEMA
from aerostrata.sources.warehouse import ParquetWarehouse
from tests.builders import write_csv_file, make_csv_row, make_df, reading, rows, utc
from tests.comparison import run_sql


@pytest.fixture
def warehouse(spark, folder, tmp_path, quarantine):
    legacy_warehouse = ParquetWarehouse(
        spark, f"{folder}/warehouse", legacy_weekdays=True
    )
    records = [
        make_csv_row("2024-03-07 01:00", co="7"),
        make_csv_row("2024-03-07 02:00"),
        make_csv_row("2024-03-07 03:00"),
    ]
    load_csv(
        legacy_warehouse, write_csv_file(tmp_path / "clean.csv", *records), quarantine
    )
    return legacy_warehouse


def test_apply_revisions_preserves_ids_and_is_restartable_and_idempotent(
    spark, warehouse, stop_at
):
    records = [
        reading("2024-03-07 01:00", aqi=4),
        reading("2024-03-07 02:00"),
        reading("2024-03-08 04:00", "NEW"),
    ]
    readings_df = make_df(spark, records, READINGS_SCHEMA)
    stop_at(warehouse.facts, "update")
    with pytest.raises(InterruptedError):
        apply_revisions(warehouse, readings_df)
    assert rows(warehouse.facts.read(), "fait_id", "aqi", "co")[:3] == [
        (1, 2, 7.0),
        (2, 2, None),
        (3, 2, None),
    ]
    assert rows(apply_revisions(warehouse, readings_df)) == [(1,)]
    versions = warehouse.facts.versions.live()
    assert (
        rows(apply_revisions(warehouse, readings_df)) == []
        and warehouse.facts.versions.live() == versions
    )
    warehouse.facts.compact()
    fact_rows = rows(warehouse.star().named_facts(), "fait_id", "abbr", "aqi", "co")
    assert fact_rows == [
        (1, "AAA", 4, None),
        (2, "AAA", 2, None),
        (3, "AAA", 2, None),
        (4, "NEW", 2, None),
    ]
    assert warehouse.facts.extent() == (4, 4)


def test_correct_weekdays_is_idempotent(warehouse):
    assert rows(correct_weekdays(warehouse), "old_nom_jour", "changed") == [
        ("mercredi", True)
    ]
    assert rows(
        warehouse.dates.read(), "date_id", "jour_semaine", "nom_jour", "nom_mois"
    ) == [(1, 4, "jeudi", "mars")]
    assert rows(correct_weekdays(warehouse), "changed") == [(False,)]


def test_refresh_rewrites_only_days_with_late_data(spark, folder):
    cutoff = utc("2024-03-04")
    initial_readings = [
        reading("2024-03-01 01:00"),
        reading("2024-03-01 02:00"),
        reading("2024-03-02 01:00"),
    ]
    late_reading = reading(
        "2024-03-01 01:00", aqi=5, doc_path="AAA/AAA_history.json", landed_at=cutoff
    )
    summary = DailySummary(spark, folder)
    summary.build(make_df(spark, initial_readings, READINGS_SCHEMA))
    for _ in range(2):
        summary.refresh(
            make_df(spark, [*initial_readings, late_reading], READINGS_SCHEMA),
            since=cutoff,
        )
        assert rows(summary.read(), "row_count", "mean_aqi", "refreshed") == [
            (1, 2.0, False),
            (2, 3.5, True),
        ]
    assert spark.read.parquet(summary.versions.current()).count() == 1


def test_coverage_is_estimated_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT coalesce(strftime(make_timestamp(epoch_us(timestamp_utc)), '%Y-%m'), 'all') AS period,
               count(*), count(DISTINCT abbr), count(DISTINCT (abbr, timestamp_utc))
        FROM readings WHERE abbr IS NOT NULL
        GROUP BY ROLLUP (strftime(make_timestamp(epoch_us(timestamp_utc)), '%Y-%m')) ORDER BY period"""
    expected_rows = [
        tuple(record.values()) for record in run_sql(exact_sql, data_dir).to_pylist()
    ]
    for actual, expected in zip(
        rows(approx_distinct_coverage(spark, data_dir)), expected_rows, strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_coverage_for_month_range_is_estimated_from_stored_sketches(spark, folder):
    month_city_pairs = [(1, "A"), (2, "B"), (2, "B"), (3, "B"), (3, None)]
    records = [
        reading(f"2024-0{month}-01", city_code) for month, city_code in month_city_pairs
    ]
    CoverageSketches(spark, folder).build(make_df(spark, records, READINGS_SCHEMA))
    assert rows(CoverageSketches(spark, folder).over("2024-02", "2024-03")) == [
        (3, 1, 2)
    ]
    assert rows(CoverageSketches(spark, folder).over(last="2023-12")) == []
