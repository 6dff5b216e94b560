"""Boundary tests for reports and analytics on small datasets."""

from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from aerostrata.analytics import audits, feeds, reports, series
from aerostrata.operators import dedup
from aerostrata.schemas import READINGS_SCHEMA, VIEW_NAME
from tests.builders import make_df, reading, rows, make_star, utc


def hourly(
    abbr: str, measure: str, values: list, start: str = "2024-03-01", **overrides
) -> list[dict]:
    hours = (utc(start) + timedelta(hours=n) for n in range(len(values)))
    return [
        reading(hour, abbr, **{measure: value}, **overrides)
        for hour, value in zip(hours, values, strict=True)
    ]


def test_dedup_keeps_latest_version_per_second_then_first_reading_per_minute(spark):
    backfill = reading(
        "2024-03-07 06:00",
        aqi=4,
        doc_path="AAA/AAA_history_1.json",
        landed_at=utc("2020-01-01"),
    )
    records = [
        reading("2024-03-07 06:00", aqi=5, co=1.0),
        backfill,
        backfill,
        reading("2024-03-07 06:00:04", aqi=1),
    ]
    readings_df = make_df(spark, records, READINGS_SCHEMA)
    assert rows(
        dedup.clean_readings_with_versions(readings_df), "aqi", "co", "versions"
    ) == [(1, None, 1), (4, None, 2)]
    assert rows(dedup.first_per_minute(readings_df), "aqi", "collapsed") == [(4, 2)]


def test_latest_per_city_uses_timestamp_and_legacy_report_uses_max_ids(spark):
    first_day = [reading("2024-03-01 06:00"), reading("2024-03-01 18:00")]
    star = make_star(spark, [*first_day, reading("2024-03-02 06:00", pm2_5=1.26)])
    assert rows(reports.latest_per_city(star), "heure_utc", "pm2_5", "pm10") == [
        ("06:00", 1.26, None)
    ]
    assert rows(reports.latest_per_city(star, for_display=True), "pm2_5", "pm10") == [
        (1.3, 0.0)
    ]
    assert rows(reports.latest_by_max_ids(star)) == []


def test_worst_days_filters_by_exact_mean_and_ranks_by_rounded_mean(spark):
    below_threshold = [3] * 23 + [2]
    rounds_up = [3, 3, 3, 4]
    rounds_down = [3, 3, 4]
    star = make_star(
        spark,
        hourly("A", "aqi", below_threshold)
        + hourly("C", "aqi", rounds_down)
        + hourly("B", "aqi", rounds_up),
    )
    assert reports.worst_days(star).collect() == [
        (f"City {code}", date(2024, 3, 1), 3.3) for code in "BC"
    ]
    assert rows(reports.worst_days(star, count=1), "ville") == [("City B",)]


def test_pollutant_means_are_exact_before_rounding(spark):
    rounding_ties = hourly("A", "co", [1.0, 1.01, None]) + hourly("B", "co", [-1.005])
    star = make_star(spark, rounding_ties + hourly("C", "co", [1e20]))
    assert rows(reports.pollutant_means(star), "avg_co", "avg_no") == [
        (-1.01, None),
        (1.01, None),
        (1e20, None),
    ]


def test_pm_correlation_groups_by_city_name_and_is_null_for_zero_variance(spark):
    same_name = [
        reading("2024-03-01", code, ville="Twin", pm2_5=x, pm10=-x)
        for code, x in (("D", 1.0), ("E", 3.0))
    ]
    constant = hourly("A", "pm2_5", [1.0, 2.0, 3.0], pm10=0.1)
    single = hourly("B", "pm2_5", [1.0], pm10=2.0)
    star = make_star(
        spark, [*constant, *single, *hourly("C", "pm2_5", [1.0]), *same_name]
    )
    assert rows(reports.pm_correlation(star)) == [
        ("City A", None),
        ("City B", None),
        ("Twin", -1.0),
    ]


def test_register_view_replaces_existing_view(spark):
    for code in "AB":
        make_star(spark, [reading("2024-03-01", code)]).register_view()
        assert rows(spark.sql(f"SELECT abbr, nom_jour FROM {VIEW_NAME}")) == [
            (code, "jeudi")
        ]


def test_audit_detects_duplicate_keys_and_orphaned_facts(spark):
    star = make_star(
        spark,
        [
            reading("2024-03-01", "A"),
            reading("2024-03-01", "B", aqi=6, pm2_5=1.0, pm10=-1.0),
        ],
    )
    facts_df = star.facts.union(star.facts.filter("aqi = 2"))
    invalid_star = type(star)(
        facts_df, star.cities.filter("abbr = 'A'"), star.dates, star.times
    )
    violations = dict(
        rows(audits.warehouse_violations(invalid_star), "rule", "violations")
    )
    assert (
        violations == {rule: int(not rule.startswith("unused")) for rule in violations}
        and len(violations) == 9
    )


def test_rolling_window_excludes_reading_exactly_24_hours_old(spark):
    values = {
        "03-01 12:00:00": 1e18,
        "03-01 12:00:01": 1.0,
        "03-02 00:00": -1.0,
        "03-02 12:00": 3.0,
    }
    readings_df = make_df(
        spark,
        [reading(f"2024-{ts}", pm2_5=value) for ts, value in values.items()],
        READINGS_SCHEMA,
    )
    assert rows(series.rolling_particulates(readings_df))[-1][2:] == (2, 2.0, None)


def test_snapshot_join_matches_across_midnight_within_three_hours_inclusive(spark):
    snapshots = [reading(f"2024-03-02 02:00:0{n}", doc_kind="snapshot") for n in (0, 1)]
    readings_df = make_df(
        spark,
        [
            reading("2024-03-01 23:00", aqi=None),
            *snapshots,
            reading("2024-03-02 03:00"),
        ],
        READINGS_SCHEMA,
    )
    assert [row[4] for row in rows(feeds.join_snapshots_to_hourly(readings_df))] == [
        utc("2024-03-01 23:00"),
        None,
    ]


def test_detects_stuck_feed_spanning_multiple_days(spark):
    values = [1.0] + [2.0] * 7 + [3.0] * 60 + [4.0] * 6 + [None] * 9
    readings_df = make_df(spark, hourly("A", "pm2_5", values), READINGS_SCHEMA)
    assert rows(feeds.stuck_feeds(readings_df), "pm2_5", "row_count") == [
        (2.0, 7),
        (3.0, 60),
    ]


def test_interpolates_gaps_of_up_to_six_hours(spark):
    star = make_star(
        spark, hourly("A", "pm2_5", [0.0, *[None] * 6, 7.0, *[-9999.0] * 7, 15.0])
    )
    filled = rows(series.interpolate_hourly_gaps(star), "pm2_5", "filled")
    assert filled == [
        (0.0, False),
        *((pytest.approx(n), True) for n in range(1, 7)),
        (7.0, False),
        (15.0, False),
    ]


def test_day_exactly_at_limit_is_not_an_exceedance_and_breaks_streak(spark):
    above_limit = [25.01] * 24
    at_limit = [24.9, 25.1] * 12
    star = make_star(
        spark,
        hourly("A", "pm2_5", above_limit * 2 + at_limit + above_limit + [99.0] * 17),
    )
    assert rows(series.exceedance_days(star)) == [
        ("A", 2024, 4, 3, 2, pytest.approx(25.01))
    ]
