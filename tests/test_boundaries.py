"""Tests for each query's thresholds and ties, using small synthetic inputs and hand-computed expected results."""

import hashlib
import json
from datetime import date, timedelta

import pytest

from aerostrata.queries.catalogue import all_queries
from tests.awkward_tables import write_tables
from tests.builders import (
    make_csv_row,
    make_document,
    make_entry,
    reading,
    rows,
    make_star_records,
    utc,
)

# Midnight at the start of a Thursday.
START = utc("2024-03-07")


def at(hours: float = 0, seconds: float = 0):
    return START + timedelta(hours=hours, seconds=seconds)


def series(
    measure: str, values: list, abbr: str = "AAA", first: int = 0, **overrides
) -> list[dict]:
    """Build hourly readings starting at hour ``first``, skipping hours whose value is ``...``."""
    hourly_values = (
        (hour, value) for hour, value in enumerate(values, first) if value is not ...
    )
    return [
        reading(at(hour), abbr, **{measure: value}, **overrides)
        for hour, value in hourly_values
    ]


def make_registry_records(*codes: str) -> list[dict]:
    return [
        {"abbr": code, "nom": f"City {code}", "lat": 1.0, "lon": 2.0, "pays": "XA"}
        for code in codes
    ]


def calls(*requests: tuple[int, int, list[tuple]]) -> list[dict]:
    """Build API call log records from history requests given as (start hour, end hour, responses)."""
    defaults = {
        "endpoint": "history",
        "lat": 1.0,
        "lon": 2.0,
        "called_at": START,
        "elapsed_ms": 1,
    }
    records = [
        defaults
        | {
            "range_start": at(start_hour),
            "range_end": at(end_hour),
            "http_status": status,
            "body": body,
        }
        for start_hour, end_hour, responses in requests
        for status, body in responses
    ]
    return [call | {"call_id": n} for n, call in enumerate(records)][::-1]


def deliveries(*versions: list[dict]) -> list[dict]:
    records = [
        row | {"delivery": number}
        for number, version in enumerate(versions, 1)
        for row in version
    ]
    return [row | {"row_no": n} for n, row in enumerate(records)][::-1]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *columns, **tables: rows(
        all_queries()[name](spark, write_tables(tables, tmp_path)), *columns
    )


def test_warehouse_totals_date_range_uses_fact_dates_not_ids(run):
    star = make_star_records(
        [
            reading("2024-03-07"),
            reading("2024-03-09"),
            reading("2024-03-05"),
            reading("2024-03-30"),
        ]
    )
    star["fait_qualite_air"].pop()
    assert run("warehouse_totals", **star) == [(3, date(2024, 3, 5), date(2024, 3, 9))]


def test_request_can_succeed_on_third_attempt_but_not_fourth(run):
    success = (399, "{}")
    error = (400, "{}")
    truncated = (200, "{")
    log = calls(
        (0, 0, [success, error]),
        (1, 1, [truncated, success]),
        (2, 2, [error, truncated, success]),
        (3, 3, [truncated] * 3 + [success]),
    )
    assert run("fetch_retry_summary", api_calls=log) == [
        ("history", 1.0, 2.0, 4, 3, 2, 1, 9, 14)
    ]
    run_summary = run(
        "fetch_run_summary", "succeeded", "failed", "attempts", api_calls=log
    )
    assert run_summary == [(0, 1, 3), (1, 0, 1), (1, 0, 2), (1, 0, 3)]


def test_counts_constraint_violations_at_boundary_values(run):
    stored = make_csv_row("2024-03-07")
    delivery = [
        stored,
        stored | {"ville": "x" * 100},
        stored | {"ville": "x" * 101},
        stored | {"aqi": ""},
    ]
    delivery += [
        make_csv_row("2024-03-08 00:01", "FIVES"),
        make_csv_row("2024-03-07", "SIXSIX"),
        make_csv_row("2024-03-08"),
    ]
    tables = {"clean_rows": deliveries(delivery), **make_star_records([reading(START)])}
    assert dict(run("check_delivery_constraints", "rule", "violations", **tables)) == {
        "required": 1,
        "too_long": 2,
        "invalid": 3,
        "duplicate_key": 1,
        "unknown_city": 1,
        "unknown_date": 2,
        "unknown_time": 1,
        "already_stored": 2,
    }


def test_delivery_changes_compares_first_row_per_key_to_last_delivery_with_that_key(
    run,
):
    base_row = make_csv_row("2024-03-07")
    zero_co_row = make_csv_row("2024-03-07", co="0")
    versions = deliveries(
        [base_row, zero_co_row],
        [zero_co_row, base_row],
        [make_csv_row("2024-03-08")],
        [zero_co_row],
    )
    changes = run(
        "delivery_changes",
        "delivery",
        "added",
        "revised",
        "unchanged",
        clean_rows=versions,
    )
    assert changes == [(1, 1, 0, 0), (2, 0, 1, 0), (3, 1, 0, 0), (4, 0, 0, 1)]


def test_registry_comparison_treats_null_as_mismatch_and_counts_duplicates_once(run):
    readings = [
        reading(START, "A"),
        *[reading(START, "B", ville=None, longitude=2.5)] * 2,
        reading(START, "a"),
    ]
    assert run(
        "registry_drift", readings=readings, villes=make_registry_records("A", "B", "C")
    ) == [
        ("A", "ok", 1, 0, 0, 0),
        ("B", "drifted", 1, 1, 0, 1),
        ("C", "no_data", 0, 0, 0, 0),
        ("a", "unregistered", 1, None, None, None),
    ]


def test_city_history_starts_new_version_on_name_revert_but_not_at_midnight(run):
    readings = series("ville", ["x", None, None, "x"], first=22)
    history = run(
        "city_attribute_history",
        "version_no",
        "valid_from",
        "valid_to",
        "row_count",
        readings=readings,
    )
    assert history == [
        (1, at(22), at(23), 1),
        (2, at(23), at(25), 2),
        (3, at(25), None, 1),
    ]


def test_reading_one_second_past_the_hour_does_not_fill_gap(run):
    readings = [*series("aqi", [1, None, ..., 1, ..., ..., 1]), reading(at(2, 1))]
    assert run("missing_hour_ranges", readings=readings) == [
        ("AAA", at(2), at(2), 1),
        ("AAA", at(4), at(5), 2),
    ]


def test_dropped_entries_are_attributed_to_first_applicable_step(run):
    times = ["00:00:00", "00:00:30", "00:00:59", "00:01:00"]
    bodies = [
        make_document("A", None, *(make_entry(f"1970-01-01 {time}") for time in times)),
        make_document("A", make_entry("1970-01-01", None)),
        make_document("", {}, make_entry("1970-01-01")),
        "cut short on purpose",
    ]
    docs = [
        {"landing_id": n, "doc_path": str(n), "landed_at": START, "body": body}
        for n, body in enumerate(bodies)
    ]
    assert run("trace_raw_to_facts", raw_documents=docs) == [
        ("0", True, 5, 1, 0, 1, 0, 1, 2),
        ("1", True, 1, 0, 0, 0, 1, 0, 0),
        ("2", True, 2, 1, 1, 0, 0, 0, 0),
        ("3", False, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_monthly_completeness_cuts_off_at_end_of_previous_day(run):
    timestamps = [
        at(24, -1),
        at(23),
        at(24),
        utc("2023-04-01"),
        utc("2023-03-31 23:59:59"),
        utc("2024-02-29 23:30"),
    ]
    tables = {
        "readings": list(map(reading, timestamps)),
        "villes": make_registry_records("AAA"),
    }
    months = run(
        "monthly_completeness",
        "month_start",
        "expected_hours",
        "covered_hours",
        **tables,
    )
    covered_months = [
        (date(2023, 4, 1), 720, 1),
        (date(2024, 2, 1), 696, 1),
        (date(2024, 3, 1), 168, 1),
    ]
    assert (
        len(months) == 12 and [month for month in months if month[2]] == covered_months
    )


def test_ozone_window_requires_six_values_and_is_dated_by_its_last_hour(run):
    six_valid = series("o3", [0, 1, 2, 3, 4, 50], first=18)
    five_valid = series("o3", [1, 1, 1, 1, 1, -1], "BBB")
    assert run("ozone_daily_max_8h", **make_star_records(six_valid + five_valid)) == [
        ("AAA", date(2024, 3, 7), 1, 10.0),
        ("AAA", date(2024, 3, 8), 2, 10.0),
    ]


def test_pollution_episode_starts_at_aqi_three_spans_midnight_and_reports_earliest_peak(
    run,
):
    star = make_star_records(
        [*series("aqi", [2, 3, 5, 5, ..., 3], first=21), reading(at(25, 60), aqi=5)]
    )
    episodes = run(
        "pollution_episodes",
        "first_hour",
        "last_hour",
        "hours",
        "peak_aqi",
        "peak_at",
        **star,
    )
    assert episodes == [(at(22), at(24), 3, 5, at(23)), (at(26), at(26), 1, 3, at(26))]


def test_aqi_transitions_and_outlook_skip_gaps_and_invalid_levels(run):
    star = make_star_records(series("aqi", [3, 3, 4, 6, 5, ..., 3, 0], first=23))
    assert run("aqi_transitions", **star) == [
        ("AAA", 3, 3, 1, 0.5),
        ("AAA", 3, 4, 1, 0.5),
    ]
    outlook = run("aqi_outlook", **star)
    assert len(outlook) == 24 and outlook[:2] == [
        ("AAA", 1, 3, 3.5, 0.5),
        ("AAA", 2, 3, 3.75, 0.75),
    ]


def test_correlation_includes_zeros_excludes_sentinels_and_is_null_for_zero_variance(
    run,
):
    values = [(0, 2), (1, 1), (2, 0), (-9999, 7)]
    star = make_star_records(
        [reading(at(n), co=co, no=no, no2=5) for n, (co, no) in enumerate(values)]
    )
    matrix = {
        (a, b): stats for _, a, b, *stats in run("pollutant_correlation_matrix", **star)
    }
    assert len(matrix) == 28 and matrix["co", "no"] == [3, pytest.approx(-1)]
    assert (matrix["no", "no2"], matrix["co", "nh3"]) == ([4, None], [0, None])


def test_stratified_sample_drops_highest_hash_from_stratum_of_21(run):
    timestamps = sorted(
        map(at, range(21)),
        key=lambda ts: hashlib.sha256(b"AAA|%d" % ts.timestamp()).digest(),
    )
    sample = run(
        "stratified_reading_sample",
        "timestamp_utc",
        "weight",
        readings=series("aqi", [1] * 21 + [2, None]),
    )
    assert sample == [*((ts, 1.05) for ts in sorted(timestamps[:20])), (at(21), 1.0)]


def test_rollup_subtotals_average_fact_rows_and_use_calendar_quarters(run):
    facts = [
        reading("2024-03-31", aqi=1),
        reading("2024-03-30", aqi=1),
        reading("2024-04-01", "BBB", aqi=4),
    ]
    rollup = run(
        "calendar_rollup",
        "place",
        "period",
        "facts",
        "mean_aqi",
        **make_star_records(facts),
    )
    assert len(rollup) == 20 and [row[1:] for row in rollup if row[0] == "XA"] == [
        ("2024", 3, 2.0),
        ("2024-03", 2, 1.0),
        ("2024-04", 1, 4.0),
        ("2024-Q1", 2, 1.0),
        ("2024-Q2", 1, 4.0),
        ("all", 3, 2.0),
    ]


def test_weekday_profile_uses_actual_weekdays_numbered_from_sunday(run):
    facts = [
        reading("2024-03-09 23:59", no2=0),
        reading("2024-03-09 23:00", aqi=5, no2=-1),
        reading("2024-03-10"),
    ]
    profile = run(
        "weekday_hour_profile",
        "jour_semaine",
        "heure",
        "mean_aqi",
        "mean_no2",
        **make_star_records(facts),
    )
    assert profile == [(0, 0, 2.0, None), (6, 23, 3.5, 0.0)]


def test_utc_offset_increments_at_seven_and_a_half_degrees_longitude(run):
    facts = [
        reading(at(5), code, pays=code, longitude=lon)
        for code, lon in (("A", 7.4), ("B", 7.5), ("C", -90))
    ]
    day_parts = run(
        "aqi_by_local_day_part", "pays", "periode_journee", **make_star_records(facts)
    )
    assert day_parts == [("A", "nuit"), ("B", "matin"), ("C", "soiree")]


def test_revisions_are_ordered_by_landing_time_then_path(run):
    versions = [
        ("c", 0, None),
        ("a", 1, 0.0),
        ("b", 1, 0.0),
        ("b", 1, 0.0),
        ("d", 1, 4.0),
    ]
    readings = [
        reading(START, doc_path=path, landed_at=at(hour), co=co)
        for path, hour, co in versions
    ]
    columns = ["version_no", "measure", "old_value", "new_value", "doc_path"]
    changes = run("provider_revisions", *columns, readings=readings)
    assert changes == [(2, "co", None, 0.0, "a"), (4, "co", 0.0, 4.0, "d")]


def test_ingest_lateness_floors_delays_and_uses_strict_out_of_order_comparison(run):
    times = [(0, 86_400.9), (-1, 86_400), (10, 86_400), (100_000, 99_999.5)]
    readings = [
        reading(at(0, event_s), landed_at=at(0, landed_s))
        for event_s, landed_s in times
    ]
    metrics = run(
        "ingest_lateness",
        "mean_delay_s",
        "max_delay_s",
        "over_a_day",
        "out_of_order",
        readings=readings,
    )
    assert metrics == [((86_400 + 86_401 + 86_390 - 1) / 4, 86_401, 1, 1)]


def test_percentiles_round_rank_up(run):
    readings = series("co", [*range(10), -1, None]) + series(
        "co", list(range(11)), "BBB"
    )
    percentiles = run("pollutant_percentiles", readings=readings)
    assert percentiles == [
        ("AAA", "co", 10, 4, 8, 9, 9),
        ("BBB", "co", 11, 5, 9, 10, 10),
    ]


def test_outliers_must_exceed_ten_mads_and_require_nonzero_mad(run):
    readings = series("co", [-10.5, -10, -1, 0, 0, 1, 1, 10, 10.5]) + series(
        "co", [0, 0, 0, 999], "BBB"
    )
    assert run("pollutant_outliers", "value", "median", "mad", readings=readings) == [
        (-10.5, 0, 1),
        (10.5, 0, 1),
    ]


def test_tied_means_share_rank_and_previous_rank_uses_only_prior_month(run):
    levels = [
        ("A", 1, 5),
        ("A", 3, 3),
        ("B", 2, 1),
        ("B", 3, 3),
        ("C", 2, 2),
        ("C", 3, 1),
    ]
    facts = [
        reading(f"2024-0{month}-01", code, aqi=aqi, pays=str(code == "A"))
        for code, month, aqi in levels
    ]
    columns = ["month_start", "abbr", "world_rank", "country_rank", "previous_rank"]
    ranking = run("monthly_city_ranking", *columns, **make_star_records(facts))
    assert [row[1:] for row in ranking[3:]] == [
        ("A", 1, 1, None),
        ("B", 1, 1, 2),
        ("C", 3, 2, 1),
    ]


# On the equator, A and B are 49.9 km apart across the antimeridian, and C is 50.1 km east of B.
LONGITUDES = {"A": 179.8, "B": -179.7512, "C": -179.3006}


def make_equator_reading(code: str, hour: int, **measures) -> dict:
    return reading(at(hour), code, latitude=0.0, longitude=LONGITUDES[code], **measures)


def test_neighbour_correlation_pairs_cities_within_50_km_on_timestamps_with_valid_values(
    run,
):
    values = {"A": [0, 1, 2, 3], "B": [4, 2, 0, -1], "C": [1, 2, 3, 4]}
    facts = [
        make_equator_reading(code, hour, pm2_5=value)
        for code in values
        for hour, value in enumerate(values[code])
    ]
    assert run("neighbour_correlation", **make_star_records(facts)) == [
        ("A", "B", pytest.approx(49.9, abs=0.01), 3, pytest.approx(-1))
    ]


def test_regional_episodes_connect_neighbours_on_same_day_and_same_city_on_next_day(
    run,
):
    levels = [("B", 0, 2), ("B", 1, 4), ("A", 0, 3), ("C", 0, 5), ("B", 24, 3)]
    levels += [("A", 48, 3), ("B", 48, 2), ("B", 49, 3)]
    star = make_star_records(
        [make_equator_reading(code, hour, aqi=aqi) for code, hour, aqi in levels]
    )
    episodes = run(
        "regional_episodes",
        "date_utc",
        "abbr",
        "episode_abbr",
        "city_days",
        "cities",
        **star,
    )
    assert [(day.day, *rest) for day, *rest in episodes] == [
        (7, "A", "A", 3, 2),
        (7, "B", "A", 3, 2),
        (7, "C", "C", 1, 1),
        (8, "B", "A", 3, 2),
        (9, "A", "A", 1, 1),
    ]


def test_stream_keeps_max_doc_path_regardless_of_arrival_order(run):
    versions = [
        (0, "b", 0, 1),
        (0, "c", 50, None),
        (0, "a", 99, 3),
        (1, "e", 0, 4),
        (1, "d", 99, 5),
    ]
    readings = [
        reading(at(hour), doc_path=path, landed_at=at(landed), aqi=aqi)
        for hour, path, landed, aqi in versions
    ]
    actual = run(
        "stream_late_data", "doc_path", "aqi", "first_aqi", "revised", readings=readings
    )
    assert actual == [("c", None, 1, True), ("e", 4, 4, False)]


def test_sliding_window_is_end_exclusive_and_keeps_only_first_version(run):
    readings = [
        reading(at(0), pm2_5=0),
        reading(at(24, -1), pm2_5=4),
        reading(at(24), pm2_5=8),
        reading(at(1)),
    ]
    readings.append(reading(at(1), doc_path="late", landed_at=at(99), pm2_5=99))
    windows = run(
        "stream_sliding_particulates", "window_start", "mean_pm2_5", readings=readings
    )
    assert windows == list(
        zip(map(at, range(-18, 25, 6)), [0, 0, 0, 2, 6, 6, 6, 8], strict=True)
    )


def test_half_hour_snapshot_matches_both_adjacent_hours(run):
    snapshots = [
        reading(at(0, second), doc_kind="snapshot") for second in (-1801, -1800)
    ]
    readings = [*snapshots, reading(at(-1), aqi=None), reading(at(0))]
    pairs = run(
        "stream_snapshot_hourly_match",
        "snapshot_at",
        "hourly_at",
        "agree",
        readings=readings,
    )
    assert pairs == [
        (at(0, -1801), at(-1), None),
        (at(0, -1800), at(-1), None),
        (at(0, -1800), at(0), True),
    ]


def test_fetch_health_classifies_calls_by_status_per_hour(run):
    log = calls((0, 0, [(status, None) for status in (None, 399, 400, 429, 430, 200)]))
    log[0] |= {"called_at": at(1), "elapsed_ms": 7}
    log[1] |= {"called_at": at(1, -0.001), "elapsed_ms": 6}
    assert run("stream_fetch_health", api_calls=log) == [
        ("history", at(0), 5, 1, 1, 2, 2.0, 6),
        ("history", at(1), 1, 0, 0, 0, 7.0, 7),
    ]


def test_pollutant_means_stay_exact_when_sum_exceeds_64_bits(run):
    facts = [
        reading(at(n), co=value, no=1e30)
        for n, value in enumerate([1e17, 0.02, -1e17, 4e13])
    ]
    assert run("pollutant_means", "avg_co", "avg_no", **make_star_records(facts)) == [
        (10_000_000_000_000.01, 1e30)
    ]
