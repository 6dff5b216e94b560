"""Forecast each city's PM2.5 a few hours ahead.

A single regression, shared by all cities, predicts the change in ln(1 + PM2.5). Its features use
only the city's own history, so it can also forecast cities that were not in the training data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, log1p, pmod, zeroifnull
from pyspark.sql.window import WindowSpec

from aerostrata.frames import checkpoint
from aerostrata.functions.times import start_of_hour, utc_date
from aerostrata.models.linear import predict_linear, log_to_concentration, fit_linear
from aerostrata.models.store import ModelStore
from aerostrata.operators.star import StarSchema

HORIZON_HOURS = 6
SEASONAL_LOOKBACK_DAYS = 14
FEATURES = ("below_recent_mean", "below_daily_mean", "usual_change")


def _rolling_total(
    agg_col: Column, window: WindowSpec, first: int, last: int
) -> Column:
    """Sum or count over hour offsets ``first`` to ``last`` in linear time by subtracting two cumulative totals."""
    cumulative = [
        zeroifnull(agg_col.over(window.rangeBetween(Window.unboundedPreceding, end)))
        for end in (last, first - 1)
    ]
    return cumulative[0] - cumulative[1]


def build_hourly_features(star: StarSchema) -> DataFrame:
    """Return each observed hour with its features and, where known, ``actual_pm2_5`` at the forecast horizon.

    ``usual_change`` is the mean change after the same hour on previous days, shrunk towards zero for small samples.
    """
    city_window = Window.partitionBy("ville_id").orderBy("hour")
    same_hour_window = Window.partitionBy("ville_id", pmod("hour", 24)).orderBy("hour")
    observed_df = (
        star.hourly("pm2_5").filter("pm2_5 >= 0").withColumn("level", log1p("pm2_5"))
    )
    day_total, day_count = (
        _rolling_total(agg_fn("level"), city_window, -23, 0)
        for agg_fn in (F.sum, count)
    )
    window_columns = {
        "actual_pm2_5": F.max("pm2_5").over(
            city_window.rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
        ),
        "below_recent_mean": avg("level").over(city_window.rangeBetween(-2, 0))
        - col("level"),
        "below_daily_mean": day_total / day_count - col("level"),
    }
    change_total, change_count = (
        _rolling_total(
            agg_fn("change"), same_hour_window, -24 * SEASONAL_LOOKBACK_DAYS, -24
        )
        for agg_fn in (F.sum, count)
    )
    return (
        observed_df.withColumns(window_columns)
        .withColumn("change", log1p("actual_pm2_5") - col("level"))
        .withColumn("usual_change", change_total / (change_count + 1))
    )


def train(hours: DataFrame, store: ModelStore) -> None:
    """Fit the model on the output of :func:`build_hourly_features` and save it."""
    store.save(
        fit_linear(
            hours.filter("change IS NOT NULL"),
            {name: col(name) for name in FEATURES},
            col("change"),
        )
    )


def predict(hours: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``forecast_pm2_5`` from the saved model to the output of :func:`build_hourly_features`."""
    change = predict_linear(store.load(), {name: col(name) for name in FEATURES})
    return hours.withColumn(
        "forecast_pm2_5", log_to_concentration(col("level") + change)
    )


def backtest(star: StarSchema, cutoff: date, store: ModelStore) -> DataFrame:
    """Train on data available before ``cutoff``, forecast from then on, and record the mean absolute errors."""
    features_df = checkpoint(
        build_hourly_features(star).filter("actual_pm2_5 IS NOT NULL")
    )
    issued_at, valid_at = (
        start_of_hour(col("hour") + offset) for offset in (0, HORIZON_HOURS)
    )
    train(features_df.filter(utc_date(valid_at) < cutoff), store)
    scored_df = predict(
        features_df.filter(utc_date(issued_at) >= cutoff), store
    ).select(
        "ville_id",
        issued_at.alias("issued_at"),
        col("pm2_5").alias("current_pm2_5"),
        "actual_pm2_5",
        "forecast_pm2_5",
    )
    store.evaluate(
        scored_df,
        forecast_error=expr("avg(abs(forecast_pm2_5 - actual_pm2_5))"),
        persistence_error=expr("avg(abs(current_pm2_5 - actual_pm2_5))"),
    )
    return star.by_code(scored_df)
