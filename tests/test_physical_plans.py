"""Tests for the physical plan properties that determine whether a query scales to large inputs."""

import re
from datetime import date

import pytest

from aerostrata.analytics import geography, reports
from aerostrata.frames import literal_frame
from aerostrata.functions.globe import to_unit_vector
from aerostrata.operators.dedup import clean_readings
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.spatial import sum_weights_within_radius
from aerostrata.plans.maintenance import DailySummary
from aerostrata.queries.catalogue import all_queries
from aerostrata.schemas import LANDINGS_SCHEMA, READINGS_SCHEMA
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.table import Table
from aerostrata.streaming import watch
from tests.builders import make_document, make_entry, make_df, reading, utc

ANALYSIS_MODULES = ("reports", "quality", "series", "statistics")
QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.endswith(ANALYSIS_MODULES)
}


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_analyses_avoid_cross_joins_unpartitioned_windows_and_forced_city_broadcasts(
    spark, data_dir, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window.*\n.*Sort.*\n.*Exchange SinglePartition", plan)
    for join_keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan):
        assert re.fullmatch(r"(date_id|heure_id|date_utc|heure_utc)#\d+L?", join_keys)


def test_neighbour_search_uses_only_equi_joins(awkward, plan_of):
    for result_df in (
        geography.nearest_cities(awkward.registry()),
        geography.neighbour_correlation(awkward.star()),
    ):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin", plan_of(result_df)
        )


def test_report_uses_column_pruning_and_predicate_pushdown(awkward, plan_of):
    (scan,) = [
        line
        for line in plan_of(reports.pm_correlation(awkward.star())).split("\n")
        if "fait_qualite" in line
    ]
    assert (
        "struct<ville_id:bigint,pm2_5:double,pm10:double>" in scan
        and "IsNotNull(pm10)" in scan
    )


def test_readings_are_partially_deduplicated_before_shuffle(awkward, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(clean_readings(awkward.readings())),
    )


@pytest.mark.parametrize(
    "name",
    [
        "dedup_last_wins",
        "dedup_first_per_minute",
        "rolling_24h_particulates",
        "snapshot_asof_hourly",
        "provider_revisions",
        "pollutant_percentiles",
        "pollutant_outliers",
    ],
)
def test_readings_without_skew_are_shuffled_once(spark, data_dir, plan_of, name):
    assert plan_of(all_queries()[name](spark, data_dir)).count("Exchange") == 1


def test_outlier_detection_sorts_once_for_median_and_once_for_deviation(
    spark, data_dir, plan_of
):
    assert (
        plan_of(all_queries()["pollutant_outliers"](spark, data_dir)).count(
            "sort_array"
        )
        == 2
    )


def test_reading_a_day_prunes_partitions_and_row_groups(spark, folder, plan_of):
    table = Table(spark, folder, "day date, value int", day="day")
    table.append(
        literal_frame(
            spark, [(date(2024, month, 1), 0) for month in (1, 6)], table.schema
        )
    )
    plan = plan_of(table.read([date(2024, 6, 1)]))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*span#\d+L = 621", plan)
        and "EqualTo(day,2024-06-01)" in plan
    )


def test_refresh_pushes_down_affected_days_as_range_filters(
    spark, folder, plan_of, monkeypatch
):
    late_readings = [
        reading(f"2024-01-0{day} 12:00", landed_at=utc("2024-03-04"))
        for day in (1, 2, 5)
    ]
    make_df(
        spark, [*late_readings, reading("2024-01-03")], READINGS_SCHEMA
    ).write.parquet(f"{folder}/archive")
    summary = DailySummary(spark, f"{folder}/summary")
    plans = []
    monkeypatch.setattr(summary, "upsert", lambda df: plans.append(plan_of(df)))
    summary.refresh(spark.read.parquet(f"{folder}/archive"), since=utc("2024-03-04"))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plans[0])
    assert (
        pushed_filters.count("GreaterThanOrEqual(timestamp_utc")
        == pushed_filters.count("LessThan(timestamp_utc")
        == 2
    )


def test_small_pair_tables_use_explicit_partition_count_before_fan_out(
    awkward, plan_of
):
    locations_df = (
        awkward.registry()
        .groupBy(to_unit_vector("lat", "lon").alias("at"))
        .count()
        .withColumnRenamed("count", "weight")
    )
    results = {
        "a": geography.neighbour_correlation(awkward.star()),
        "box": sum_weights_within_radius(locations_df, 50),
    }
    for partition_key, result_df in results.items():
        assert re.search(
            rf"hashpartitioning\({partition_key}#\d+L, 4\), REPARTITION_BY_NUM",
            plan_of(result_df),
        )


def test_lookup_join_does_not_broadcast_high_row_count_table_with_small_files(
    spark, folder, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", 80_000)
    spark.range(5_000).selectExpr("string(id) AS key").write.parquet(f"{folder}/keys")
    large_df = spark.range(100_000).selectExpr("id", "string(id % 10000) AS key")
    joined_df = lookup_join(
        large_df, spark.read.parquet(f"{folder}/keys"), ["key"], ["id"], count=5_000
    )
    assert "Broadcast" not in plan_of(joined_df)
    assert joined_df.count() == 50_000


def test_watcher_does_not_broadcast_paths_or_entries_for_many_files(
    spark, folder, configure, plan_of, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", 40_000)
    raw_zone = RawZone(spark, f"{folder}/raw")
    plans = []
    raw_zone.start_from(f"{folder}/landed")
    watcher = watch.CleanTableWatcher(raw_zone, f"{folder}/watch")
    original_checkpoint_and_count = watch.checkpoint_and_count
    original_upsert = watcher.entries.upsert

    def capture_plan(df):
        plans.append(plan_of(df))
        return df

    monkeypatch.setattr(
        watch,
        "checkpoint_and_count",
        lambda df: original_checkpoint_and_count(capture_plan(df)),
    )
    monkeypatch.setattr(
        watcher.entries,
        "upsert",
        lambda updates_df, deletes_df, note: original_upsert(
            updates_df, capture_plan(deletes_df), note
        ),
    )
    for day in (1, 2):
        body = make_document("A", make_entry(f"2024-01-0{day}"))
        files = [
            (day * 10_000 + n, f"A/{n}.json", utc(f"2024-03-0{day}"), body)
            for n in range(2_000)
        ]
        literal_frame(spark, files, LANDINGS_SCHEMA).write.parquet(
            f"{folder}/landed", "append"
        )
        assert watcher.check() == (day, 2_000, 1, 0, day - 1)
    assert len(plans) == 4 and not any(
        re.search(r"BroadcastHashJoin .*doc_path", plan) for plan in plans
    )
    assert watcher.entries.read().count() == 2_000
