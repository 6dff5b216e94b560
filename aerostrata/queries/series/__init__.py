"""Per-city time series analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.analytics import series
from aerostrata.models import outlook, trend
from aerostrata.sources.dataset import Dataset


def rolling_24h_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean reading with its city's trailing 24-hour particulate means.

    The window is time-based and excludes readings exactly 24 hours older. Null and negative values are
    treated as missing.
    """
    return series.rolling_particulates(Dataset(spark, data_dir).readings())


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily maximum of the rolling eight-hour ozone mean.

    Following air-quality regulations, a window requires six of its eight hourly values and is assigned
    to the day of its last hour. ``windows`` is the number of such windows in the day.
    """
    return series.ozone_daily_maximum(Dataset(spark, data_dir).star())


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's pollution episodes.

    An episode is a run of consecutive full hours at AQI 3 or higher; a missing hour ends it. Each row
    includes the peak, the time it was first reached, and the mean PM2.5.
    """
    return series.pollution_episodes(Dataset(spark, data_dir).star())


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly PM2.5 with short gaps interpolated.

    Gaps of up to six hours are linearly interpolated and flagged as ``filled``. Longer gaps are left
    unfilled, and no values are extrapolated.
    """
    return series.interpolate_hourly_gaps(Dataset(spark, data_dir).star())


def pm25_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with mean PM2.5 above 25 micrograms per cubic metre, per city and year.

    A day requires 18 hourly values to be assessed. ``longest_streak`` is the longest run of consecutive
    exceedance days within the year.
    """
    return series.exceedance_days(Dataset(spark, data_dir).star())


def pm25_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the PM2.5 trend for each city.

    Returns the Theil-Sen slope of the daily means, in micrograms per cubic metre per day. This is the median
    slope over all pairs of days, so it is robust to outliers. A city requires at least two days of data.
    """
    return trend.compute_pollutant_trend(Dataset(spark, data_dir).star())


def aqi_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's hourly AQI transition probabilities.

    Returns one row per city and pair of levels observed exactly an hour apart. The probabilities of the
    transitions from each level sum to 1.
    """
    return series.aqi_transitions(Dataset(spark, data_dir).star())


def aqi_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's expected AQI and probability of poor air quality for the next 24 hours.

    Uses a Markov chain fitted to the city's hourly transitions, starting from its latest level. Poor
    air quality is defined as AQI 4 or 5.
    """
    return outlook.aqi_outlook(Dataset(spark, data_dir).star())
