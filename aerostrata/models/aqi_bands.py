"""Predict the provider's air quality index (AQI) level from pollutant concentrations.

The AQI is the highest band reached by any pollutant, so the model is a table of band thresholds
in µg/m³. They are fitted from a single histogram of the training data, whose size is bounded by the
range of a double. Prediction is a plain SQL expression that ignores missing pollutants.
"""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    log1p,
    posexplode,
    when,
)

from aerostrata.models.store import ModelStore
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import AQI_LEVELS, POLLUTANTS

# One entry per level above the first, mapping each pollutant to the minimum concentration for that level.
BandThresholds = list[dict[str, float]]

# Histogram bins per unit of ln(1 + value), which resolves thresholds to within 1.6 percent.
STEPS_PER_LOG = 64
CONFIDENCES = (0.8, 0.9, 0.95, 0.98)


def _build_histogram(facts: DataFrame) -> pd.DataFrame:
    """Count facts by ``pollutant`` index, log-scale concentration bin (``step``) and ``aqi``."""
    values = facts.select(
        "aqi", posexplode(array(*POLLUTANTS)).alias("pollutant", "value")
    ).where("value >= 0")
    bin_index = floor(log1p("value") * STEPS_PER_LOG).alias("step")
    return (
        values.groupBy("pollutant", bin_index, "aqi")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(["step", "aqi"])
    )


def _fit_level_thresholds(
    histogram: pd.DataFrame, level: int, confidence: float
) -> dict[str, float]:
    """Find the per-pollutant thresholds for ``level`` that maximize true positives minus a false-positive penalty.

    A bin has positive gain if the fraction of its facts at or above the level exceeds ``confidence``.
    """
    limits = {}
    for pollutant_idx, bins in histogram.groupby("pollutant"):
        gains = bins["count"] * ((bins["aqi"] >= level) - confidence)
        cumulative_gains = (
            gains.groupby(bins["step"]).sum().sort_index(ascending=False).cumsum()
        )
        if cumulative_gains.max() > 0:
            limits[POLLUTANTS[pollutant_idx]] = math.expm1(
                cumulative_gains.idxmax() / STEPS_PER_LOG
            )
    return limits


def _predict_level(limits: BandThresholds) -> Column:
    """Return the highest level for which any pollutant meets its threshold."""
    conditions = [
        " OR ".join(f"{name} >= {limit!r}D" for name, limit in band.items()) or "false"
        for band in limits
    ]
    cases = [
        f"WHEN {condition} THEN {level}"
        for level, condition in zip(AQI_LEVELS[1:], conditions, strict=True)
    ]
    return expr(f"CASE {' '.join(reversed(cases))} ELSE {AQI_LEVELS[0]} END")


def train(facts: DataFrame, store: ModelStore) -> None:
    """Fit band thresholds for each of ``CONFIDENCES`` and save the set that is most accurate on ``facts``."""
    labeled = facts.where(col("aqi").isin(*AQI_LEVELS))
    histogram = _build_histogram(labeled)
    candidates = [
        [
            _fit_level_thresholds(histogram, level, confidence)
            for level in AQI_LEVELS[1:]
        ]
        for confidence in CONFIDENCES
    ]
    correct_counts = array(
        *(
            F.sum((_predict_level(limits) == col("aqi")).cast("int"))
            for limits in candidates
        )
    ).alias("hits")
    level_stats = (
        labeled.groupBy("aqi").agg(count("*").alias("facts"), correct_counts).collect()
    )
    best_idx = max(
        range(len(candidates)), key=lambda i: sum(row.hits[i] for row in level_stats)
    )
    _, most_frequent_level = max(
        ((row.facts, row.aqi) for row in level_stats), default=(0, AQI_LEVELS[0])
    )
    store.save({"limits": candidates[best_idx], "commonest": most_frequent_level})


def predict(readings: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``predicted_aqi`` using the saved model. Rows with no valid pollutant value get the most frequent level."""
    model = store.load()
    level = when(greatest(*POLLUTANTS) >= 0, _predict_level(model["limits"])).otherwise(
        model["commonest"]
    )
    return readings.withColumn("predicted_aqi", level.cast("smallint"))


def backtest(star: StarSchema, cutoff: date, store: ModelStore) -> DataFrame:
    """Train on facts before ``cutoff``, predict on the rest, and record the accuracy."""
    train_df, test_df = star.split(cutoff)
    train(train_df, store)
    predictions = predict(test_df, store).select("fait_id", "aqi", "predicted_aqi")
    store.evaluate(
        predictions.where(col("aqi").isin(*AQI_LEVELS)),
        accuracy=expr("avg(int(predicted_aqi = aqi))"),
        commonest_level_accuracy=expr(f"avg(int(aqi = {store.load()['commonest']}))"),
    )
    return predictions
