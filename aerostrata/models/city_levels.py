"""Adjust AQI levels so that cities with different date coverage are comparable.

A city's daily mean AQI is modeled as a city level plus a country-wide daily effect, with a ridge
penalty on the effects. Given the effects, each level is a simple mean, so the levels can be
eliminated. This leaves one linear system per country, with one equation per calendar day, to which
cities contribute independently. The system is summed across tasks and solved exactly, without
iteration, regardless of the number of cities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, count, explode, struct

from aerostrata.frames import checkpoint
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.star import StarSchema

_EQUATIONS_SCHEMA = (
    "pays string, days array<int>, matrix array<double>, right array<double>"
)


def _partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the partial normal equations for each country in each batch of cities."""
    for batch in batches:
        for country, cities in batch.groupby("pays"):
            days, day_idx = np.unique(
                np.concatenate(cities["day_numbers"].values), return_inverse=True
            )
            day_counts = cities["days"].to_numpy()
            observed = np.zeros((len(cities), len(days)))
            observed[np.repeat(np.arange(len(cities)), day_counts), day_idx] = 1
            matrix = (
                np.diag(observed.sum(axis=0)) - (observed.T / day_counts) @ observed
            )
            anomalies = np.concatenate(cities["means"].values) - np.repeat(
                cities["raw_level"].to_numpy(), day_counts
            )
            rhs = np.bincount(day_idx, anomalies)
            yield pd.DataFrame(
                {
                    "pays": [country],
                    "days": [days],
                    "matrix": [matrix.ravel()],
                    "right": [rhs],
                }
            )


def _solve_effects(
    key: tuple[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Incrementally sum one country's partial equations and solve for the daily effects."""
    matrix = pd.DataFrame(dtype=float)
    rhs = pd.Series(dtype=float)
    for batch in batches:
        for row in batch.itertuples():
            block = pd.DataFrame(
                row.matrix.reshape(len(row.days), -1), row.days, row.days
            )
            matrix = matrix.add(block, fill_value=0)
            rhs = rhs.add(pd.Series(row.right, row.days), fill_value=0)
    ridge_matrix = matrix.loc[rhs.index, rhs.index].fillna(0).to_numpy() + np.eye(
        len(rhs)
    )
    yield pd.DataFrame(
        {
            "pays": key[0],
            "day": rhs.index,
            "effect": np.linalg.solve(ridge_matrix, rhs.to_numpy()),
        }
    )


def compute_adjusted_levels(star: StarSchema) -> DataFrame:
    """Return each city's number of ``days``, its ``raw_level`` and that level adjusted for country-wide daily effects."""
    daily = star.daily_aqi().selectExpr(
        "ville_id", "unix_date(date_utc) AS day", "aqi_total / facts AS mean"
    )
    series = daily.groupBy("ville_id").agg(
        count("*").cast("int").alias("days"),
        avg("mean").alias("raw_level"),
        collect_list(struct("day", "mean")).alias("series"),
    )
    cities = checkpoint(
        star.with_city(series, "abbr", "pays").selectExpr(
            "abbr",
            "pays",
            "days",
            "raw_level",
            "series.day AS day_numbers",
            "series.mean AS means",
        )
    )
    effects = checkpoint(
        cities.orderBy("pays", "abbr")
        .mapInPandas(_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy("pays")
        .applyInPandas(_solve_effects, "pays string, day int, effect double")
    )
    city_days = cities.select(
        "abbr", "pays", "days", "raw_level", explode("day_numbers").alias("day")
    )
    return (
        lookup_join(city_days, effects, ["pays", "day"], ["abbr"])
        .groupBy("abbr", "days", "raw_level")
        .agg((col("raw_level") - avg("effect")).alias("adjusted_level"))
    )
