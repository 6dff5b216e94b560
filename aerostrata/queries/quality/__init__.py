"""Data quality and reconciliation checks for the deliveries, the archive and the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerostrata.analytics import audits, feeds
from aerostrata.plans.maintenance import CoverageSketches
from aerostrata.queries.collection import AS_OF
from aerostrata.session import new_work_folder
from aerostrata.sources.dataset import Dataset


def check_delivery_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse constraint violations and conflicts per delivery and rule.

    This is a dry run of a load. All eight rules, from missing required fields to already stored facts,
    are reported even if their count is 0. A row can violate several rules.
    """
    dataset = Dataset(spark, data_dir)
    return audits.delivery_violations(dataset.deliveries(), dataset.star())


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, revised and unchanged facts per delivery and city, relative to earlier deliveries.

    Each delivery is deduplicated to its first valid row per city and minute. Incremental loads ignore
    revised facts, so their count indicates when a reset or an upsert is needed.
    """
    return audits.delivery_changes(Dataset(spark, data_dir).deliveries())


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations, implausible measures and unreferenced dimension members by rule.

    Always returns nine rows, each with the number of rows ``checked`` and of ``violations``. Parquet
    does not enforce constraints, so they are validated here.
    """
    return audits.warehouse_violations(Dataset(spark, data_dir).star())


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored facts with facts rebuilt from the archive, per city and day.

    Each minute is counted as ``same``, ``revised``, ``only_stored`` or ``only_rebuilt``. This measures
    how far the insert-only warehouse has drifted from the archive.
    """
    dataset = Dataset(spark, data_dir)
    return audits.reconcile(dataset.readings(), dataset.star())


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose name, country or coordinates differ from the registry, per city code.

    Exports match on the name, so they silently drop rows of a renamed city. The ``status`` is
    'unregistered', 'no_data', 'drifted' or 'ok'. Exact duplicates are counted once.
    """
    dataset = Dataset(spark, data_dir)
    return audits.registry_drift(dataset.readings(), dataset.registry())


def provider_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision the provider made to a previously published value.

    Versions of a reading are numbered by landing time. Returns one row per version and measure that
    differs from the previous version, using null-safe comparison.
    """
    return feeds.provider_revisions(Dataset(spark, data_dir).readings())


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each city's name, country and coordinates.

    The city dimension keeps only the first values seen. Here each consecutive run of identical
    attributes is a version, valid until the next one starts.
    """
    return feeds.city_attribute_history(Dataset(spark, data_dir).readings())


def missing_hour_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each city's hourly series.

    Returns one row per run of missing full hours between two hours with readings. Both bounds are
    inclusive, so the ranges can be used directly for backfill requests.
    """
    return feeds.missing_hour_ranges(Dataset(spark, data_dir).readings())


def monthly_completeness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each registered city's hourly coverage for each of the last twelve months.

    Returns one row per city and month, including months without data. An hour is covered if it
    contains at least one reading.
    """
    dataset = Dataset(spark, data_dir)
    return feeds.monthly_completeness(dataset.readings(), dataset.registry(), as_of)


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion latency and out-of-order arrivals by day and document kind.

    Latency is measured from event time to landing time. A row is out of order if a newer reading for
    the same city landed before it. Exact duplicates are counted once.
    """
    return feeds.ingest_lateness(Dataset(spark, data_dir).readings())


def stuck_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least six hours in which a city's feed repeated the same values.

    Consecutive clean readings must match on all eight pollutants and be at most an hour apart.
    A feed whose pollutants are all null is not considered stuck.
    """
    return feeds.stuck_feeds(Dataset(spark, data_dir).readings())


def snapshot_asof_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each real-time snapshot to the latest preceding hourly reading.

    Matches the city's latest hourly or backfilled reading within a three-hour lookback. Unmatched
    snapshots are kept, with nulls.
    """
    return feeds.join_snapshots_to_hourly(Dataset(spark, data_dir).readings())


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of the archive and use them to estimate distinct city and reading counts.

    Returns one row per month and one for 'all'. ``row_count`` is exact; the two estimates have a
    standard error under one percent and need no deduplication.
    """
    sketches = CoverageSketches(spark, new_work_folder(spark, "coverage"))
    sketches.build(Dataset(spark, data_dir).readings())
    return sketches.by_month().unionByName(
        sketches.over().withColumn("period", lit("all"))
    )
