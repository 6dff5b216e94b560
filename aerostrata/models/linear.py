"""Compute means, covariances and least-squares fits from a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, greatest, least, lit

# Exponentiating a larger value risks overflowing a double.
_MAX_LOG_VALUE = 700.0


class Moments(NamedTuple):
    """The row count, means and population covariances of a set of columns."""

    rows: int
    means: np.ndarray
    covariances: np.ndarray


def moments(df: DataFrame, columns: Sequence[Column]) -> Moments:
    """Compute the moments of non-null ``columns``, or all zeros if ``df`` is empty.

    Values are summed as offsets from one sample row. This keeps the sums of products numerically
    stable and gives a constant column a variance of exactly zero.
    """
    num_columns = len(columns)
    values_df = df.select(
        *(column.cast("double").alias(f"v{n}") for n, column in enumerate(columns))
    )
    reference_row = values_df.first()
    if reference_row is None:
        return Moments(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))
    offsets_df = values_df.selectExpr(
        *(f"v{n} - {value!r}D AS v{n}" for n, value in enumerate(reference_row))
    )
    upper_indices = np.triu_indices(num_columns)
    terms = [f"v{n}" for n in range(num_columns)] + [
        f"v{a} * v{b}" for a, b in zip(*upper_indices, strict=True)
    ]
    count, *sums = offsets_df.selectExpr(
        "count(*)", *(f"sum({term})" for term in terms)
    ).first()
    mean_offsets, mean_products = np.split(np.array(sums) / count, [num_columns])
    second_moments = np.zeros((num_columns, num_columns))
    second_moments[upper_indices] = second_moments.T[upper_indices] = mean_products
    return Moments(
        count,
        np.array(reference_row) + mean_offsets,
        second_moments - np.outer(mean_offsets, mean_offsets),
    )


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    l2_penalty: float = 10.0,
) -> dict[str, float]:
    """Fit a ridge regression and return the ``intercept`` and feature weights, all zero if ``df`` is empty."""
    count, means, covariances = moments(df, [*features.values(), target])
    regularised_gram = count * covariances[:-1, :-1] + l2_penalty * np.eye(
        len(features)
    )
    weights = np.linalg.solve(regularised_gram, count * covariances[:-1, -1])
    return {
        "intercept": float(means[-1] - weights @ means[:-1]),
        **dict(zip(features, weights.tolist(), strict=True)),
    }


def predict_linear(
    weights: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Build the prediction column for a model from :func:`fit_linear`."""
    return sum(
        (value * weights[name] for name, value in features.items()),
        lit(weights["intercept"]),
    )


def log_to_concentration(log_value: Column) -> Column:
    """Invert ln(1 + value), clamping so that the result is finite and non-negative."""
    return expm1(least(greatest(log_value, lit(0.0)), lit(_MAX_LOG_VALUE)))
