"""Standard reports and dashboard tables built from the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.analytics import reports, summaries
from aerostrata.sources.dataset import Dataset


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fact count and the date range of the facts.

    Always returns one row. Dates without facts are excluded, and both dates are null for an empty warehouse.
    """
    return reports.totals(Dataset(spark, data_dir).star())


def readings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts for each city.

    Ordered by name. Cities that share a name are counted separately, and cities without facts are omitted.
    """
    return reports.readings_per_city(Dataset(spark, data_dir).star())


def latest_per_city(
    spark: SparkSession, data_dir: str, for_display: bool = False
) -> DataFrame:
    """Return the latest fact for each city.

    Recency is based on event time, not ids. ``for_display`` rounds the pollutants to one decimal and
    replaces nulls with 0.
    """
    return reports.latest_per_city(Dataset(spark, data_dir).star(), for_display)


def latest_by_max_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy latest-reading report, which uses surrogate keys instead of event time.

    Selects the fact with both the maximum date id and the maximum time id for a city, which may not
    exist. Retained for comparison with legacy output during a migration.
    """
    return reports.latest_by_max_ids(Dataset(spark, data_dir).star())


def pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean concentration of each of the eight pollutants per city.

    Means are computed exactly, then rounded half away from zero to two decimals. Only nulls are
    excluded; error sentinel values are included as stored.
    """
    return reports.pollutant_means(Dataset(spark, data_dir).star())


def aqi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per city and AQI level.

    Ordered by name and level. Levels without facts are omitted, and levels outside 1 to 5 are not
    filtered out.
    """
    return reports.aqi_distribution(Dataset(spark, data_dir).star())


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten city-days with the highest mean AQI.

    Cities that share a name are grouped together. Days with an unrounded mean of at least 3 qualify,
    and are ranked by that mean rounded to one decimal, then by name and date.
    """
    return reports.worst_days(Dataset(spark, data_dir).star())


def aqi_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AQI by day part: night, morning, afternoon and evening.

    Day parts are in UTC. Results are aggregated across all cities and sorted by descending mean.
    """
    return reports.aqi_by_day_part(Dataset(spark, data_dir).star())


def pm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between PM2.5 and PM10 by city name.

    Uses the facts that have both values. The coefficient is rounded to three decimals, and is null if
    either series is constant.
    """
    return reports.pm_correlation(Dataset(spark, data_dir).star())


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts joined to their dimensions, and register the result as a SQL view.

    The 25 columns are returned as stored, including incorrect weekday names. The view is named
    ``vue_qualite_air_complete``.
    """
    return Dataset(spark, data_dir).star().register_view()


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up air quality by country and city and by year, quarter and month, with all subtotals.

    Returns one row per location and period with facts. Means are always computed from the facts, never
    from lower-level means.
    """
    return summaries.calendar_rollup(Dataset(spark, data_dir).star())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's weekly profile of traffic and ozone pollution.

    Returns one row per city, calendar weekday (0 is Sunday) and UTC hour with facts. Negative
    concentrations are treated as missing.
    """
    return summaries.weekday_hour_profile(Dataset(spark, data_dir).star())


def aqi_by_local_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise air quality by country and local day part, which the UTC report mixes across time zones.

    Local time is derived from each city's longitude. Nitrogen dioxide and ozone are reported alongside
    the AQI because they peak at different times of day.
    """
    return summaries.solar_day_part_profile(Dataset(spark, data_dir).star())


def monthly_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly global and national rank, along with the previous month's rank.

    Rank 1 has the highest mean AQI, and ties share a rank. ``previous_rank`` is null if the city had
    no facts in the previous month.
    """
    return summaries.monthly_city_ranking(Dataset(spark, data_dir).star())
