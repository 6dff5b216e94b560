"""Tests for models and estimates, validated against brute-force results or on held-out days."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from aerostrata.analytics.statistics import approximate_quantiles
from aerostrata.models import (
    apportionment,
    aqi_bands,
    city_levels,
    forecast,
    imputation,
    patterns,
    trend,
)
from aerostrata.models.store import ModelStore
from aerostrata.queries.learning import TEST_START_DATE
from aerostrata.schemas import POLLUTANTS
from aerostrata.sources.dataset import Dataset
from tests.builders import reading, rows, make_star, utc


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Dataset(spark, data_dir).star()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def star(request, sample, awkward):
    return sample if request.param == "sample" else awkward.star()


@pytest.fixture
def store(spark, folder):
    return ModelStore(spark, folder)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_aqi_model_is_accurate_on_held_out_days(sample, store):
    scored = table(aqi_bands.backtest(sample, TEST_START_DATE, store)).query(
        "1 <= aqi <= 5"
    )
    accuracy = (scored.aqi == scored.predicted_aqi).mean()
    assert accuracy >= 0.85
    assert store.evaluation()["accuracy"] == pytest.approx(accuracy)
    assert store.evaluation()["commonest_level_accuracy"] < accuracy


def test_forecast_beats_persistence_baseline(sample, store):
    scored = table(forecast.backtest(sample, TEST_START_DATE, store))
    errors = [
        (scored[name] - scored.actual_pm2_5).abs().mean()
        for name in ("forecast_pm2_5", "current_pm2_5")
    ]
    assert errors[0] <= 0.85 * errors[1]
    assert list(store.evaluation().values()) == pytest.approx(errors)


def test_pm10_imputation_median_error_is_within_20_percent(sample, store):
    scored = table(imputation.backtest(sample, TEST_START_DATE, store)).query(
        "pm10 > 0"
    )
    error = ((scored.estimated_pm10 - scored.pm10).abs() / scored.pm10).median()
    assert error <= 0.2 and store.evaluation()[
        "median_relative_error"
    ] == pytest.approx(error, rel=0.05)


@pytest.mark.parametrize(
    ("model", "column", "least"),
    [
        (aqi_bands, "predicted_aqi", 1),
        (forecast, "forecast_pm2_5", 0),
        (imputation, "estimated_pm10", 0),
    ],
)
def test_backtest_has_no_data_leakage_and_scores_edge_case_rows(
    awkward, store, model, column, least
):
    star = awkward.star()
    train_df, test_df = star.split(TEST_START_DATE)
    saved_models = []
    for facts_df in (star.facts, train_df, test_df):
        predictions = table(
            model.backtest(
                replace(star, facts=facts_df.drop("date_utc")), TEST_START_DATE, store
            )
        )[column]
        assert np.isfinite(predictions).all() and (predictions >= least).all()
        saved_models.append(store.load())
    assert saved_models[0] == (
        saved_models[1] if model is aqi_bands else pytest.approx(saved_models[1])
    ) and len(predictions)


def test_hourly_features_do_not_depend_on_future_readings(spark):
    readings = [
        reading(utc("2024-03-01") + timedelta(hours=n), pm2_5=float(n * 7 % 13))
        for n in range(80)
    ]
    full_df, truncated_df = (
        forecast.build_hourly_features(make_star(spark, history))
        for history in (readings, readings[:60])
    )
    assert rows(full_df, "hour", *forecast.FEATURES)[:60] == rows(
        truncated_df, "hour", *forecast.FEATURES
    )


def test_predict_requires_a_saved_model(sample, store):
    with pytest.raises(FileNotFoundError):
        imputation.predict(sample.facts, store)


def test_adjusted_levels_solve_the_least_squares_problem(star, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    expected = {}
    for _, facts in table(star.named_facts("pays")).groupby("pays"):
        daily_means = facts.groupby(["abbr", "date_utc"], as_index=False).aqi.mean()
        city_dummies, date_dummies = (
            pd.get_dummies(daily_means[name], dtype=float)
            for name in ("abbr", "date_utc")
        )
        design = np.hstack([city_dummies, date_dummies])
        penalty = np.diag([0] * city_dummies.shape[1] + [1] * date_dummies.shape[1])
        expected |= zip(
            city_dummies.columns,
            np.linalg.solve(design.T @ design + penalty, design.T @ daily_means.aqi),
        )
    assert dict(
        rows(city_levels.compute_adjusted_levels(star), "abbr", "adjusted_level")
    ) == pytest.approx(expected, abs=1e-9)


def test_principal_components_are_eigenvectors_of_the_correlation_matrix(star):
    values = table(star.facts)[list(POLLUTANTS)]
    log_values = np.log1p(values[(values >= 0).all(axis=1)])
    actual = table(patterns.compute_principal_components(star.facts))
    for (_, component), variance in zip(
        actual.groupby("component"), np.linalg.eigvalsh(log_values.corr())[::-1]
    ):
        axis = component.set_index("pollutant").loading[list(POLLUTANTS)].to_numpy()
        assert log_values.corr().to_numpy() @ axis == pytest.approx(
            variance * axis
        ) and axis @ axis == pytest.approx(1)
        assert axis.max() == np.abs(
            axis
        ).max() and component.variance_share.max() == pytest.approx(variance / 8)
    assert len(actual) == 24 and set(actual.facts) == {len(log_values)}
    assert (
        rows(
            patterns.compute_principal_components(star.facts.withColumn("co", lit(0.1)))
        )
        == []
    )


def test_approximate_quantile_rank_error_is_within_one_percent(star):
    facts = table(star.named_facts("pays"))
    actual = table(approximate_quantiles(star))
    assert (
        len(actual)
        == 3 * (facts.groupby("pays")[list(POLLUTANTS)].max() >= 0).to_numpy().sum()
    )
    for country, pollutant, percentile, count, estimate in actual.itertuples(
        index=False
    ):
        values = facts[pollutant][(facts.pays == country) & (facts[pollutant] >= 0)]
        ranks = np.flatnonzero(np.sort(values) == estimate) + 1
        assert (
            count == len(values)
            and np.abs(ranks - count * percentile / 100).min() <= count / 100 + 1
        )


def get_complete_curves(star) -> pd.DataFrame:
    observed = table(star.named_facts()).query(
        "pm2_5 >= 0 and heure_utc.str.endswith(':00')"
    )
    return np.log1p(
        observed.pivot(
            index=["abbr", "date_utc"], columns="heure_utc", values="pm2_5"
        ).dropna()
    )


def test_similar_days_are_approximate_nearest_neighbours_from_other_cities(sample):
    curves = get_complete_curves(sample)
    actual = (
        table(patterns.find_similar_days(sample))
        .set_index(["abbr", "date_utc"])
        .loc[curves.index]
    )
    cities = curves.index.get_level_values("abbr").to_numpy()
    points = curves.to_numpy()
    distances = np.where(
        cities[:, None] == cities,
        np.inf,
        np.linalg.norm(points[:, None] - points, axis=2),
    )
    matches = curves.index.get_indexer(
        list(zip(actual.match_abbr, actual.match_date, strict=True))
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), matches]
    )
    assert (actual.distance <= 1.25 * distances.min(axis=1)).mean() >= 0.9


def test_daily_profiles_are_clustered_around_stored_centroids(spark, sample, folder):
    curves = get_complete_curves(sample)
    profiles = patterns.DailyProfiles(spark, folder)
    actual = (
        table(profiles.learn(sample)).set_index(["abbr", "date_utc"]).loc[curves.index]
    )
    centred_curves = curves.sub(curves.mean(axis=1), axis=0)
    centroids = centred_curves.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(centred_curves.to_numpy()[:, None] - centroids, axis=2)
    assert np.array(
        [shape for _, shape in rows(profiles.read(), "cluster", "mean_shape")]
    ) == pytest.approx(centroids)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster]
    )
    assert (
        len(centroids) == 4
        and (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    )
    assert (actual.distance**2).sum() <= 0.8 * (
        (centred_curves - centred_curves.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("peaks", [[3], [3, 3, 9], [3] * 20 + [9, 12, 15]])
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, folder, peaks):
    city_hours = [
        (str(n), hour, peak) for n, peak in enumerate(peaks) for hour in range(24)
    ]
    readings = [
        reading(f"2024-03-01 {hour:02}:00", code, pm2_5=9.0 * (hour == peak))
        for code, hour, peak in city_hours
    ]
    actual = table(
        patterns.DailyProfiles(spark, folder).learn(make_star(spark, readings))
    )
    assert actual.cluster.nunique() == len(set(peaks)) and actual.distance.max() < 1e-9


def test_apportionment_recovers_sources_of_synthetic_mixtures(spark, store):
    profiles = {
        source: np.isin(POLLUTANTS, tracers) * 1.0
        for source, tracers in apportionment.TRACERS.items()
    }
    rng, records = np.random.default_rng(5), []
    for n, source in enumerate(profiles):
        for hour in range(24):
            contributions = rng.uniform(0, 1, 4) + np.eye(4)[n] * (
                20 if hour == 7 else 8
            )
            concentrations = dict(
                zip(POLLUTANTS, contributions @ list(profiles.values()), strict=True)
            )
            missing_values = {"nh3": None, "no": -9999.0} if source == "dust" else {}
            records.append(
                reading(
                    f"2024-03-01 {hour:02}:00",
                    source[:5],
                    **concentrations | missing_values,
                )
            )
    actual = table(
        apportionment.apportion_city_sources(make_star(spark, records), store)
    )
    top_sources = actual.loc[actual.groupby("abbr").share.idxmax()]
    assert (top_sources.source.str[:5] == top_sources.abbr).all() and (
        top_sources.share > 0.7
    ).all()
    assert set(top_sources.peak_hour) == {7} and (actual[list(POLLUTANTS)] >= 0).all(
        axis=None
    )
    assert actual.groupby("abbr").share.sum().tolist() == pytest.approx([1] * 4)
    observed = pd.DataFrame(records).groupby("abbr").pm2_5.mean()
    assert actual.groupby("abbr").pm2_5.sum().tolist() == pytest.approx(
        observed.tolist(), rel=0.05
    )


@pytest.mark.parametrize("length", [2, 3, 4, 300, 302])
def test_median_slope_without_pair_enumeration_matches_brute_force(monkeypatch, length):
    rng = np.random.default_rng(length)
    days = np.cumsum(rng.integers(1, 4, length))
    values = rng.integers(0, 50, length) + np.arange(length) / 7
    expected = trend.median_slope(days, values)
    monkeypatch.setattr(trend, "LISTING_LIMIT", 0)
    assert trend.median_slope(days, values) == pytest.approx(expected, rel=1e-9)
