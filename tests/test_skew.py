"""Tests that plans for skewed keys and for tables too large to broadcast match the default plans' results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from aerostrata.analytics import feeds, geography, statistics, summaries
from aerostrata.operators import joins, skew
from aerostrata.operators.joins import SALT_BUCKETS, lookup_join
from aerostrata.operators.numbering import with_sorted_sequence, rank_distinct_values
from aerostrata.queries.catalogue import all_queries, equivalent_sql
from tests.builders import rows
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def assert_matches_sql(result_df, query_name, dataset) -> None:
    assert_same_rows(
        result_df.toArrow(),
        run_sql(equivalent_sql(all_queries()[query_name]), dataset.folder),
    )


def partition_sizes(df) -> list[int]:
    return [size for (size,) in rows(df.groupBy(spark_partition_id()).count(), "count")]


SKEWED_QUERIES = {
    "pollutant_percentiles": lambda dataset: statistics.pollutant_percentiles(
        dataset.readings(), crowd_limit=200
    ),
    "pollutant_outliers": lambda dataset: statistics.pollutant_outliers(
        dataset.readings(), crowd_limit=200
    ),
    "provider_revisions": lambda dataset: feeds.provider_revisions(
        dataset.readings(), crowd_limit=45
    ),
    "ingest_lateness": lambda dataset: feeds.ingest_lateness(
        dataset.readings(), crowd_limit=2
    ),
    "monthly_city_ranking": lambda dataset: summaries.monthly_city_ranking(
        dataset.star(), crowd_limit=2
    ),
    "neighbour_correlation": lambda dataset: geography.neighbour_correlation(
        dataset.star(), cell_limit=1
    ),
    "regional_episodes": lambda dataset: geography.regional_episodes(
        dataset.star(), cell_limit=1
    ),
}


@pytest.mark.parametrize("name", SKEWED_QUERIES)
def test_query_matches_sql_with_skew_handling(awkward, name):
    assert_matches_sql(SKEWED_QUERIES[name](awkward), name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "dedup_last_wins",
        "dedup_first_per_minute",
        "rolling_24h_particulates",
        "snapshot_asof_hourly",
        "stuck_feeds",
    ],
)
def test_query_matches_sql_without_repartitioning(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", 0)
    assert_matches_sql(all_queries()[name](spark, awkward.folder), name, awkward)


@pytest.mark.parametrize(
    "name",
    ["star_view", "audit_warehouse", "load_warehouse_reset", "flatten_raw_documents"],
)
def test_query_matches_sql_without_broadcast(
    spark, awkward, configure, monkeypatch, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    assert_matches_sql(all_queries()[name](spark, awkward.folder), name, awkward)


@pytest.mark.parametrize("name", ["city_regions", "ingest_lateness"])
def test_checkpoints_join_back_to_their_source_without_adaptive_execution(
    spark, awkward, configure, name
):
    configure("spark.sql.adaptive.enabled", False)
    assert_matches_sql(all_queries()[name](spark, awkward.folder), name, awkward)


def test_repartition_is_skipped_for_skewed_keys(spark):
    balanced_df = spark.range(60_000).selectExpr("id % 1000 AS key")
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert skew.repartition_if_balanced(balanced_df, ["key"]) is not balanced_df
    assert skew.repartition_if_balanced(skewed_df, ["key"]) is skewed_df


@pytest.mark.parametrize("spread", [["id"], []])
def test_lookup_join_without_broadcast_salts_hot_key(spark, configure, spread):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(100 * SALT_BUCKETS, numPartitions=SALT_BUCKETS).selectExpr(
        "id", "id div 1000000 AS key"
    )
    sizes = partition_sizes(
        lookup_join(skewed_df, spark.range(3).toDF("key"), ["key"], spread)
    )
    assert sum(sizes) == 100 * SALT_BUCKETS and max(sizes) < 50 * SALT_BUCKETS


@pytest.mark.parametrize("few_rows", [0, 10])
def test_isolated_hot_key_stays_distributed_across_partitions(
    spark, configure, monkeypatch, few_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "FEW_ROWS", few_rows)
    skewed_df = spark.range(3000, numPartitions=SALT_BUCKETS).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    hot_key_df = skew.transform_by_group_size(
        skewed_df, ["key"], lambda df: df.filter("false"), lambda df: df, limit=10
    )
    assert (
        sum(partition_sizes(hot_key_df)) == 1000
        and max(partition_sizes(hot_key_df)) < 500
    )


def test_sorted_sequence_is_contiguous_across_partitions(spark):
    numbered_df, count = with_sorted_sequence(
        spark.range(1000).selectExpr("id * 7 % 1000 AS value"),
        ["value"],
        "n",
        start=2**40,
    )
    assert count == 1000 and len(partition_sizes(numbered_df)) > 1
    assert rows(numbered_df) == [(value, 2**40 + value) for value in range(1000)]


def test_ranks_account_for_duplicates_of_smaller_values(spark):
    df = spark.range(300).selectExpr("id % 2 AS side", "if(id < 200, 0, id) AS value")
    expected = [(side, 0, 100, 1, 150) for side in (0, 1)] + [
        (n % 2, n, 1, n // 2 + 1, 150) for n in range(200, 300)
    ]
    assert rows(rank_distinct_values(df, ["side"], "value")) == sorted(expected)
