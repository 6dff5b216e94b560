"""Distributions and correlations of the pollutants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.analytics import statistics
from aerostrata.sources.dataset import Dataset


def pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles per city and pollutant.

    Uses the nearest-rank method on the clean readings, so each result is an observed value. Null and
    negative values are treated as missing.
    """
    return statistics.pollutant_percentiles(Dataset(spark, data_dir).readings())


def pollutant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers per city and pollutant.

    An outlier is more than ten median absolute deviations from the median, which catches both spikes
    and error sentinel values. Returns one row per outlier.
    """
    return statistics.pollutant_outliers(Dataset(spark, data_dir).readings())


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles per country and pollutant.

    Uses mergeable sketches in a single pass, without sorting. Each estimate is an observed value with a
    relative rank error of at most 0.001; ``n`` is exact.
    """
    return statistics.approximate_quantiles(Dataset(spark, data_dir).star())


def pollutant_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each city.

    Returns 28 rows per city, each computed over the facts where both values are non-null and
    non-negative. The correlation is null if either series is constant.
    """
    return statistics.correlation_matrix(Dataset(spark, data_dir).star())


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted stratified sample that covers every city and its rare AQI levels.

    Selects up to 20 clean readings per city and level by the SHA-256 hash of their key. The weights in
    each stratum sum to its size.
    """
    return statistics.stratified_sample(Dataset(spark, data_dir).readings())
