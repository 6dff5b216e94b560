"""Geospatial queries over cities and their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.analytics import geography
from aerostrata.sources.dataset import Dataset


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered city's three nearest neighbours.

    Neighbours serve as fallbacks and cross-checks for a city's feed. Distances are great-circle metres,
    exact at any range, and ties are broken by the lower city code.
    """
    return geography.nearest_cities(Dataset(spark, data_dir).registry())


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5 correlation between cities within 50 km of each other.

    A correlation near 1 suggests a redundant feed, and a low one a faulty feed. Returns one row per pair
    with at least one minute in common.
    """
    return geography.neighbour_correlation(Dataset(spark, data_dir).star())


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registered cities into regions: connected components with edges of at most 50 km.

    Returns one row per city. A region is identified by its lowest city code, and ``links`` counts the
    city's direct neighbours.
    """
    return geography.city_regions(Dataset(spark, data_dir).registry())


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollution episodes that span neighbouring cities and consecutive days.

    A city-day is polluted if its mean AQI is at least 3. It is linked to the same city's next date and to polluted
    cities within 50 km on the same date. Returns one row per polluted city-day, with its episode's start date and size.
    """
    return geography.regional_episodes(Dataset(spark, data_dir).star())
