"""Robust trends: the Theil-Sen slope of each city's daily means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
    unix_date,
)

from aerostrata.operators.star import StarSchema

# Up to this many days, all pairwise slopes are materialised, which takes at most 4 MB.
LISTING_LIMIT = 1000


def _count_inversions(values: np.ndarray) -> int:
    """Count pairs ``i < j`` with ``values[i] >= values[j]`` by divide and conquer, as in a merge sort."""
    if len(values) <= 256:
        return int(np.triu(values[:, None] >= values, 1).sum())
    left, right = np.array_split(values, 2)
    return (
        _count_inversions(left)
        + _count_inversions(right)
        + int(np.searchsorted(np.sort(right), left, "right").sum())
    )


def _kth_slope(days: np.ndarray, values: np.ndarray, rank: int) -> float:
    """Find the pairwise slope of a given ``rank`` by bisection: detrending by it yields that many inversions."""
    adjacent_slopes = np.diff(values) / np.diff(days)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    for _ in range(128):
        middle = low / 2 + high / 2
        if not low < middle < high:
            break
        low, high = (
            (low, middle)
            if _count_inversions(values - middle * (days - days[0])) >= rank
            else (middle, high)
        )
    return high


def median_slope(days: np.ndarray, values: np.ndarray) -> float:
    """Return the median pairwise slope over two or more ascending ``days``, in linear memory for long series."""
    if len(days) <= LISTING_LIMIT:
        earlier, later = np.triu_indices(len(days), 1)
        return float(
            np.median((values[later] - values[earlier]) / (days[later] - days[earlier]))
        )
    num_pairs = len(days) * (len(days) - 1) // 2
    return float(
        np.mean(
            [
                _kth_slope(days, values, rank)
                for rank in {(num_pairs + 1) // 2, num_pairs // 2 + 1}
            ]
        )
    )


def _theil_sen_slopes(days: pd.Series, values: pd.Series) -> pd.Series:
    return pd.Series(map(median_slope, days, values), dtype="float64")


def compute_pollutant_trend(star: StarSchema, pollutant: str = "pm2_5") -> DataFrame:
    """Estimate a pollutant's change per day, robust to outliers, for each city with at least two days of data.

    Facts are aggregated to daily means first, so a city's series has at most one value per calendar day.
    """
    daily_means_df = (
        star.facts.where(col(pollutant) >= 0)
        .groupBy("ville_id", "date_id")
        .agg(avg(pollutant).alias("mean"))
    )
    city_series_df = (
        star.with_date(daily_means_df)
        .groupBy("ville_id")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("date_utc").alias("first_date"),
            F.max("date_utc").alias("last_date"),
            sort_array(
                collect_list(struct(unix_date("date_utc").alias("day"), "mean"))
            ).alias("series"),
        )
    )
    slope = pandas_udf(_theil_sen_slopes, "double")("series.day", "series.mean")
    return star.by_code(
        city_series_df.where("days > 1")
        .withColumn("slope_per_day", slope)
        .drop("series")
    )
