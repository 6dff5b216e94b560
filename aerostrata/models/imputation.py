"""Impute missing PM10 from the other pollutants.

The regression predicts ln(1 + PM10) - ln(1 + PM2.5), so with little training data
the estimate stays close to PM2.5, of which PM10 is a superset.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, log1p, zeroifnull

from aerostrata.functions.measures import valid_concentration
from aerostrata.models.linear import predict_linear, log_to_concentration, fit_linear
from aerostrata.models.store import ModelStore
from aerostrata.operators.star import StarSchema

COMBUSTION_GASES = ("co", "no2", "so2")


def _feature_columns() -> dict[str, Column]:
    features = {"pm2_5": log1p("pm2_5")}
    for gas in COMBUSTION_GASES:
        features |= {
            gas: zeroifnull(log1p(valid_concentration(gas))),
            f"no_{gas}": isnull(valid_concentration(gas)).cast("int"),
        }
    return features


def train(facts: DataFrame, store: ModelStore) -> None:
    """Fit the model on the facts that have both PM2.5 and PM10, and save it."""
    log_ratio = log1p("pm10") - log1p("pm2_5")
    store.save(
        fit_linear(
            facts.filter("pm2_5 >= 0 AND pm10 >= 0"), _feature_columns(), log_ratio
        )
    )


def predict(facts: DataFrame, store: ModelStore) -> DataFrame:
    """Return the facts that have PM2.5, with ``estimated_pm10`` from the saved model."""
    estimate = log_to_concentration(
        log1p("pm2_5") + predict_linear(store.load(), _feature_columns())
    )
    return facts.filter("pm2_5 >= 0").withColumn("estimated_pm10", estimate)


def backtest(star: StarSchema, cutoff: date, store: ModelStore) -> DataFrame:
    """Train on facts before ``cutoff``, score those not used in training, and record the median relative error."""
    train_df, test_df = star.split(cutoff)
    train(train_df, store)
    unseen_df = test_df.unionByName(
        train_df.filter(isnull(valid_concentration("pm10")))
    )
    scored_df = predict(unseen_df, store).select(
        "fait_id", valid_concentration("pm10").alias("pm10"), "estimated_pm10"
    )
    relative_error = expr(
        "percentile_approx(abs(estimated_pm10 - pm10) / pm10, 0.5, 1000)"
    )
    store.evaluate(
        predict(test_df.filter("pm10 > 0"), store), median_relative_error=relative_error
    )
    return scored_df
