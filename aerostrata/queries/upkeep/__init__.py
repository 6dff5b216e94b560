"""Maintenance jobs that extend, repair or refresh a working copy of the stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from aerostrata.functions.times import minute_columns
from aerostrata.operators.dedup import get_loadable_readings
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.star import (
    build_city_members,
    build_date_members,
    build_time_members,
)
from aerostrata.plans.load import merge_members
from aerostrata.plans.maintenance import DailySummary, apply_revisions, correct_weekdays
from aerostrata.schemas import MEASURES, MINUTE_KEY
from aerostrata.session import new_work_folder
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.warehouse import StarTable


def _extend_dimension(dimension: StarTable, members: DataFrame) -> DataFrame:
    """Insert the ``members`` not yet stored and return the dimension, with inserted rows flagged ``is_new``."""
    num_inserted = merge_members(dimension, members).load.inserted
    return dimension.read().withColumn(
        "is_new", col(dimension.layout.id) > dimension.extent().last_id - num_inserted
    )


def merge_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the archive's new cities into the city dimension, using each city's earliest loadable reading.

    New ids continue from the maximum stored id, in city code order. Existing members are not updated,
    even if the archive differs. Returns the full dimension, with inserted rows flagged ``is_new``.
    """
    dataset = Dataset(spark, data_dir)
    cities = dataset.warehouse_copy(new_work_folder(spark, "cities")).cities
    new_city_readings = lookup_join(
        dataset.readings(), cities.read().select("abbr"), ["abbr"], how="left_anti"
    )
    return _extend_dimension(
        cities,
        build_city_members(get_loadable_readings(new_city_readings), ["timestamp_utc"]),
    )


def merge_dim_date(
    spark: SparkSession, data_dir: str, legacy_weekdays: bool = False
) -> DataFrame:
    """Insert the archive's new dates into the date dimension.

    Only dates with a reading are inserted, with ids in date order. Weekdays are numbered from Sunday as 0,
    unless ``legacy_weekdays`` selects the legacy numbering. Returns the full dimension, with ``is_new``.
    """
    dataset = Dataset(spark, data_dir)
    members = build_date_members(
        dataset.readings().withColumns(minute_columns()), legacy_weekdays
    )
    return _extend_dimension(
        dataset.warehouse_copy(new_work_folder(spark, "dates")).dates, members
    )


def merge_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the archive's new times of day into the time dimension, at minute grain.

    Each member has an hour, minute and UTC day part, with ids assigned in time order. Returns the full
    dimension, with ``is_new``.
    """
    dataset = Dataset(spark, data_dir)
    members = build_time_members(dataset.readings().withColumns(minute_columns()))
    return _extend_dimension(
        dataset.warehouse_copy(new_work_folder(spark, "times")).times, members
    )


def repair_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the weekdays in the date dimension and return each date with its fact count.

    A legacy loader stored every weekday one day early. Ids and facts are left unchanged, and
    ``changed`` flags the corrected dates.
    """
    warehouse = Dataset(spark, data_dir).warehouse_copy(
        new_work_folder(spark, "weekdays")
    )
    dates = correct_weekdays(warehouse).join(
        warehouse.facts.read().groupBy("date_id").count(), "date_id", "left"
    )
    fact_count = zeroifnull("count").alias("facts")
    return dates.select(
        "date_id",
        "date_utc",
        "jour_semaine",
        "nom_jour",
        "old_nom_jour",
        "changed",
        fact_count,
    )


def upsert_revised_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's revised and new readings into the fact table and return each fact with its change type.

    ``change`` is 'inserted', 'updated' or 'unchanged'. Unlike a reset, this deletes no rows and
    preserves all ids, so references to facts remain valid.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy(new_work_folder(spark, "revisions"))
    is_new = col("fait_id") > warehouse.facts.extent().last_id
    updated_facts = apply_revisions(warehouse, dataset.readings()).withColumn(
        "change", lit("updated")
    )
    return (
        warehouse.star()
        .named_facts()
        .join(updated_facts, "fait_id", "left")
        .select(
            *MINUTE_KEY,
            *MEASURES,
            coalesce("change", when(is_new, "inserted").otherwise("unchanged")).alias(
                "change"
            ),
            when(~is_new, col("fait_id")).alias("stored_fait_id"),
        )
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2024, 3, 4, tzinfo=UTC)
) -> DataFrame:
    """Build a city-day summary from rows landed before ``cut``, refresh it incrementally, and return it.

    Only city-days affected by later rows are recomputed and flagged ``refreshed``. The result matches a
    full rebuild from the archive. Negative concentrations are treated as missing.
    """
    readings = Dataset(spark, data_dir).readings()
    summary = DailySummary(spark, new_work_folder(spark, "summary"))
    summary.build(readings.filter(col("landed_at") < cut))
    summary.refresh(readings, since=cut)
    return summary.read()
