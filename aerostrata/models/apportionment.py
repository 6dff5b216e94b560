"""Source apportionment by non-negative matrix factorization (NMF), following Paatero and Tapper (1994).

A sample holds a city's mean concentrations for one hour of the day in one month. It is modeled as a
non-negative mixture of a few sources, each with a non-negative pollutant profile. In each iteration, tasks
fit the source contributions of their samples and Spark sums the sufficient statistics used to update the
profiles. Missing pollutants get zero weight, so cities that never report a pollutant are still included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, trunc, try_divide

from aerostrata.frames import checkpoint
from aerostrata.functions.measures import valid_concentration
from aerostrata.models.store import ModelStore
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import POLLUTANTS

# Typical tracers determine each source's name and initial profile; the final profile is learned from the data.
TRACERS = {
    "traffic": ("co", "no", "no2"),
    "heating": ("co", "so2", "pm2_5"),
    "dust": ("pm2_5", "pm10"),
    "background": ("o3", "nh3"),
}

_COORDINATE_DESCENT_SWEEPS = 30


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve small non-negative least-squares problems, batched along the last axis, by coordinate descent."""
    solution = np.zeros_like(rhs)
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for i, row in enumerate(gram):
            step = (rhs[i] - np.einsum("kn,kn->n", row, solution)) / np.maximum(
                row[i], 1e-12
            )
            solution[i] = np.maximum(solution[i] + step, 0)
    return solution


def _fit_contributions(
    samples: pd.DataFrame, scales: np.ndarray, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled values (0 if missing), the observed-value mask and each sample's source contributions."""
    scaled = samples[list(POLLUTANTS)].to_numpy(float).T / scales[:, None]
    values = np.nan_to_num(scaled)
    observed = np.isfinite(scaled).astype(float)
    return (
        values,
        observed,
        _solve_nnls((profiles[:, None] * profiles) @ observed, profiles @ values),
    )


def _normal_equations(
    batches: Iterator[pd.DataFrame], scales: np.ndarray, profiles: np.ndarray
):
    """Yield each batch's squared error, followed by its flattened per-pollutant normal equations for the profiles."""
    for samples in batches:
        values, observed, contributions = _fit_contributions(samples, scales, profiles)
        weights = observed * samples["facts"].to_numpy()
        error = (weights * (values - profiles.T @ contributions) ** 2).sum()
        terms = np.concatenate(
            [
                error,
                (contributions[:, None] * contributions) @ weights.T,
                contributions @ (weights * values).T,
            ],
            None,
        )
        yield pd.DataFrame({"term": range(len(terms)), "value": terms})


def _estimate_contributions(
    batches: Iterator[pd.DataFrame], scales: np.ndarray, profiles: np.ndarray
) -> Iterator[pd.DataFrame]:
    for samples in batches:
        for source, contribution in enumerate(
            _fit_contributions(samples, scales, profiles)[2]
        ):
            yield samples[["ville_id", "heure", "facts"]].assign(
                source=source, amount=contribution
            )


def build_hourly_samples(star: StarSchema) -> DataFrame:
    """Compute the row count (``facts``) and pollutant means per city, month and hour of the day."""
    facts_with_time = star.with_time(star.with_date(star.facts), "heure")
    means = [avg(valid_concentration(name)).alias(name) for name in POLLUTANTS]
    month = trunc("date_utc", "month").alias("month_start")
    return facts_with_time.groupBy("ville_id", month, "heure").agg(
        count("*").alias("facts"), *means
    )


def train(
    samples: DataFrame,
    store: ModelStore,
    max_iterations: int = 30,
    tolerance: float = 0.01,
) -> None:
    """Fit and save the source profiles, stopping when the relative error reduction falls below ``tolerance``.

    Each pollutant is scaled by its mean so that carbon monoxide does not dominate the fit.
    """
    scales = np.array(
        [mean or 1.0 for mean in samples.agg(*map(avg, POLLUTANTS)).first()]
    )
    profiles = np.array(
        [
            [1.0 if name in tracers else 0.05 for name in POLLUTANTS]
            for tracers in TRACERS.values()
        ]
    )
    num_sources, errors = len(TRACERS), []
    while len(errors) < max_iterations and (
        len(errors) < 2 or errors[-1] < errors[-2] * (1 - tolerance)
    ):
        build_equations = partial(_normal_equations, scales=scales, profiles=profiles)
        terms = samples.mapInPandas(build_equations, "term int, value double")
        sums = np.array(
            [total for _, total in sorted(terms.groupBy("term").sum("value").collect())]
        )
        if not sums.size:
            break
        error, gram, rhs = np.split(sums, [1, 1 + num_sources * profiles.size])
        updated_profiles = _solve_nnls(
            gram.reshape(num_sources, *profiles.shape), rhs.reshape(profiles.shape)
        )
        profiles = updated_profiles / np.maximum(
            updated_profiles.sum(axis=1, keepdims=True), 1e-12
        )
        errors.append(error.item())
    store.save(
        {
            "sources": list(TRACERS),
            "scales": scales.tolist(),
            "profiles": profiles.tolist(),
            "errors": errors,
        }
    )


def apportion(samples: DataFrame, store: ModelStore) -> DataFrame:
    """Apply the saved model to compute ``share``, ``peak_hour`` and contributions per ``ville_id`` and ``source``.

    Shares are based on mean-scaled concentrations and sum to 1 per city. The pollutant columns hold
    the source's mean contribution in µg/m³.
    """
    model = store.load()
    scales = np.array(model["scales"])
    profiles = np.array(model["profiles"])
    schema = "ville_id bigint, heure smallint, facts bigint, source int, amount double"
    source_stats = (
        samples.mapInPandas(
            partial(_estimate_contributions, scales=scales, profiles=profiles), schema
        )
        .groupBy("ville_id", "source", "heure")
        .agg(
            F.sum(col("amount") * col("facts")).alias("total"),
            F.sum("facts").alias("facts"),
        )
        .groupBy("ville_id", "source")
        .agg(
            expr("sum(total) / sum(facts) AS amount"),
            expr(
                "max_by(heure, struct(total / facts, -heure)) FILTER (WHERE total > 0) AS peak_hour"
            ),
        )
    )
    contributions = [
        (col("amount") * lit(loadings.tolist())[col("source")]).alias(name)
        for name, loadings in zip(POLLUTANTS, (profiles * scales).T, strict=True)
    ]
    share = try_divide(
        "amount", F.sum("amount").over(Window.partitionBy("ville_id"))
    ).alias("share")
    source_name = lit(model["sources"])[col("source")].alias("source")
    return source_stats.select(
        "ville_id", source_name, share, "peak_hour", *contributions
    )


def apportion_city_sources(star: StarSchema, store: ModelStore) -> DataFrame:
    """Fit source profiles on the whole warehouse and apportion each city's pollution among the sources."""
    samples = checkpoint(build_hourly_samples(star))
    train(samples, store)
    return star.by_code(apportion(samples, store))
