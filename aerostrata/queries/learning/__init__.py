"""Models trained on warehouse data. Predictive models are evaluated on the most recent days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerostrata.models import (
    apportionment,
    aqi_bands,
    city_levels,
    forecast,
    imputation,
    patterns,
)
from aerostrata.models.store import ModelStore
from aerostrata.session import new_work_folder
from aerostrata.sources.dataset import Dataset

TEST_START_DATE = date(2024, 3, 1)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_work_folder(spark, "model"))


def learn_aqi_level(
    spark: SparkSession, data_dir: str, cut: date = TEST_START_DATE
) -> DataFrame:
    """Train an AQI level classifier on pollutant values before ``cut``, and predict levels for the remaining facts.

    The model could be used to load readings that have no AQI level. The saved model records its accuracy
    alongside a majority-class baseline.
    """
    return aqi_bands.backtest(
        Dataset(spark, data_dir).star(), cut, _create_model_store(spark)
    )


def forecast_pm25(
    spark: SparkSession, data_dir: str, cut: date = TEST_START_DATE
) -> DataFrame:
    """Forecast PM2.5 six hours ahead for every hour from ``cut`` onwards, alongside the actual values.

    Each forecast uses only data up to the hour it is made. The saved model records its mean absolute error
    alongside a persistence baseline that repeats the current value.
    """
    return forecast.backtest(
        Dataset(spark, data_dir).star(), cut, _create_model_store(spark)
    )


def impute_pm10(
    spark: SparkSession, data_dir: str, cut: date = TEST_START_DATE
) -> DataFrame:
    """Impute missing PM10 values, and predict PM10 for facts from ``cut`` onwards for evaluation.

    The features are PM2.5 and the combustion gases. Stored facts are not modified. The saved
    model records its median relative error.
    """
    return imputation.backtest(
        Dataset(spark, data_dir).star(), cut, _create_model_store(spark)
    )


def adjusted_city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean AQI, adjusted for country-wide daily effects.

    Cities cover different dates, so unadjusted means favour those observed only in low-pollution weeks.
    ``raw_level`` is the unadjusted mean of the daily means.
    """
    return city_levels.compute_adjusted_levels(Dataset(spark, data_dir).star())


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complete city-day's approximate nearest neighbour in another city by PM2.5 curve.

    A day is complete if it has all 24 hourly values, and its curve is ln(1 + value) for each hour. The
    match is approximate, but its ``distance`` is exact.
    """
    return patterns.find_similar_days(Dataset(spark, data_dir).star())


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four clusters of daily PM2.5 profiles, and assign every complete day to one.

    A profile is the day's curve minus its ``level``, so days with the same hourly pattern cluster together
    regardless of pollution level. ``distance`` is measured to the cluster centroid.
    """
    return patterns.DailyProfiles(spark, new_work_folder(spark, "profiles")).learn(
        Dataset(spark, data_dir).star()
    )


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the eight pollutants.

    PCA uses the correlation matrix of ln(1 + value) over facts that have all eight values. Returns one
    row per component and pollutant.
    """
    return patterns.compute_principal_components(Dataset(spark, data_dir).star().facts)


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each city's pollution among traffic, heating, dust and the regional background.

    Returns one row per city and source, with its ``share``, peak UTC hour and contribution to each
    pollutant. Sources are learned from the data and labelled by the tracers used to initialise them.
    """
    return apportionment.apportion_city_sources(
        Dataset(spark, data_dir).star(), _create_model_store(spark)
    )
