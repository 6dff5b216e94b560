"""Pollutant distributions: percentiles, outliers, correlations and stratified sampling."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    least,
    lit,
    nullifzero,
    sha2,
    unix_seconds,
)

from aerostrata.frames import checkpoint
from aerostrata.functions.measures import explode_cases, valid_concentration, pearson
from aerostrata.operators.dedup import clean_readings, keep_first
from aerostrata.operators.quantiles import DistributedStatistics, SingleTaskStatistics
from aerostrata.operators.skew import HOT_KEY_THRESHOLD, transform_by_group_size
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import POLLUTANTS, READING_KEY


def _compute_per_city(
    readings: DataFrame,
    statistic: Callable[
        [SingleTaskStatistics | DistributedStatistics, DataFrame], DataFrame
    ],
    crowd_limit: int,
) -> DataFrame:
    """Compute a pollutant ``statistic`` on each city's clean readings, using the distributed strategy for hot keys."""
    strategy_args = (["abbr"], POLLUTANTS, "pollutant")
    return transform_by_group_size(
        readings.filter("abbr IS NOT NULL"),
        ["abbr"],
        ordinary=lambda df: statistic(
            SingleTaskStatistics(*strategy_args), clean_readings(df.repartition("abbr"))
        ),
        crowded=lambda df: statistic(
            DistributedStatistics(*strategy_args), clean_readings(df)
        ),
        limit=crowd_limit,
    )


def pollutant_percentiles(
    readings: DataFrame, crowd_limit: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Compute the exact median, 90th and 98th percentiles and maximum per city and pollutant."""
    percentiles = {"p50": 50, "p90": 90, "p98": 98, "maximum": 100}
    validated = readings.withColumns(
        {name: valid_concentration(name) for name in POLLUTANTS}
    )
    return _compute_per_city(
        validated,
        lambda strategy, df: strategy.percentiles(df, percentiles),
        crowd_limit,
    )


def pollutant_outliers(
    readings: DataFrame, factor: float = 10, crowd_limit: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find values more than ``factor`` median absolute deviations (MAD) from the median of their city and pollutant.

    Medians are used because the spikes and sentinel values being detected would distort a mean.
    Nothing is flagged in a series whose MAD is 0.
    """
    return (
        _compute_per_city(
            readings,
            lambda strategy, df: strategy.deviations(df, "timestamp_utc"),
            crowd_limit,
        )
        .filter(F.abs(col("value") - col("median")) > nullifzero("mad") * factor)
        .select(*READING_KEY, "pollutant", "value", "median", "mad")
    )


def approximate_quantiles(
    star: StarSchema, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate pollutant quantiles per country from mergeable sketches, within 1 / ``accuracy`` relative rank error."""
    fractions = f"array({', '.join(f'{percent} / 100' for percent in percentiles)})"
    sketches = [
        expr(
            f"struct(count({name}) AS n, percentile_approx({name}, {fractions}, {accuracy}) AS estimates) AS {name}"
        )
        for name in POLLUTANTS
    ]
    estimates = {
        percent: {"estimate": col("sketch.estimates")[index]}
        for index, percent in enumerate(percentiles)
    }
    return (
        star.facts_with_city("pays")
        .select("pays", *(valid_concentration(name).alias(name) for name in POLLUTANTS))
        .groupBy("pays")
        .agg(*sketches)
        .unpivot("pays", list(POLLUTANTS), "pollutant", "sketch")
        .filter("sketch.n > 0")
        .select("pays", "pollutant", "sketch.n", explode_cases("percentile", estimates))
        .select("pays", "pollutant", "percentile", "n", "estimate")
    )


def correlation_matrix(star: StarSchema) -> DataFrame:
    """Compute pairwise pollutant correlations per city, over the facts where both values are valid."""
    indices_a, indices_b = (
        f"array{indices}"
        for indices in zip(*combinations(range(len(POLLUTANTS)), 2), strict=True)
    )
    matrix = (
        star.facts.select("ville_id", array(*POLLUTANTS).alias("values"))
        .selectExpr(
            "ville_id",
            "values",
            f"inline(arrays_zip({indices_a}, {indices_b})) AS (a, b)",
        )
        .selectExpr("ville_id", "a", "b", "get(values, a) AS x", "get(values, b) AS y")
        .selectExpr(
            "ville_id",
            "a",
            "b",
            *(f"if(x >= 0 AND y >= 0, {column}, null) AS {column}" for column in "xy"),
        )
        .groupBy("ville_id", "a", "b")
        .agg(count("x").alias("pairs"), pearson("x", "y").alias("correlation"))
    )
    name_exprs = [
        f"array{POLLUTANTS}[{column}] AS pollutant_{column}" for column in "ab"
    ]
    return star.by_code(
        matrix.selectExpr("ville_id", *name_exprs, "pairs", "correlation")
    )


def stratified_sample(readings: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a deterministic sample of up to ``per_stratum`` clean readings per city and AQI level.

    Readings are selected by a hash of their key. ``weight`` is the number of readings each sampled row represents.
    """
    stratum_key = ["abbr", "aqi"]
    population = checkpoint(
        clean_readings(readings)
        .filter("aqi IS NOT NULL")
        .select(*READING_KEY, "aqi", "pm2_5", "pm10")
    )
    key_hash = sha2(concat_ws("|", "abbr", unix_seconds("timestamp_utc")), 256)
    weights = population.groupBy(*stratum_key).agg(
        (count("*") / least(count("*"), lit(per_stratum))).alias("weight")
    )
    return (
        keep_first(population, stratum_key, [key_hash], per_stratum)
        .join(weights, stratum_key)
        .select(*population.columns, "weight")
    )
