"""Find patterns in the warehouse: principal components of pollutants and typical daily profiles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr, lit, log1p

from aerostrata.frames import checkpoint, literal_frame
from aerostrata.models.linear import moments
from aerostrata.operators.similarity import approx_nearest_neighbours
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import POLLUTANTS
from aerostrata.sources.table import Table


def compute_principal_components(
    facts: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the loadings of the leading principal components of ln(1 + value), using facts with all pollutants.

    Each component is signed so that its largest-magnitude loading is positive. The result is empty
    if any pollutant is constant, as its correlations are then undefined.
    """
    complete_df = facts.filter(" AND ".join(f"{name} >= 0" for name in POLLUTANTS))
    fact_count, _, covariances = moments(
        complete_df, [log1p(name) for name in POLLUTANTS]
    )
    stddevs = np.sqrt(np.diag(covariances).clip(0))
    rows = []
    if stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariances / np.outer(stddevs, stddevs)
        )
        for component in range(1, num_components + 1):
            eigenvector, variance_share = eigenvectors[:, -component], eigenvalues[
                -component
            ] / len(POLLUTANTS)
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, name, loading, variance_share, fact_count)
                for name, loading in zip(POLLUTANTS, loadings, strict=True)
            ]
    schema = "component int, pollutant string, loading double, variance_share double, facts bigint"
    return literal_frame(facts.sparkSession, rows, schema)


def get_complete_days(star: StarSchema) -> DataFrame:
    """Return each city and date with all 24 on-the-hour PM2.5 values, and its hourly ``curve`` of ln(1 + value)."""
    curve_sql = ", ".join(
        f"log1p(max(pm2_5) FILTER (WHERE heure = {hour}))" for hour in range(24)
    )
    days_df = (
        star.with_time(star.facts, "heure", "minute")
        .filter("minute = 0 AND pm2_5 >= 0")
        .groupBy("ville_id", "date_id")
        .agg(count("*").alias("hours"), expr(f"array({curve_sql}) AS curve"))
        .filter("hours = 24")
    )
    return star.by_code(star.with_date(days_df).select("ville_id", "date_utc", "curve"))


def find_similar_days(star: StarSchema, **search_options) -> DataFrame:
    """Match each complete day to a day with a similar curve in another city; see :func:`approx_nearest_neighbours`."""
    points_df = get_complete_days(star).selectExpr(
        "abbr AS owner", "date_utc AS item", "curve AS vector"
    )
    return approx_nearest_neighbours(points_df, **search_options).toDF(
        "abbr", "date_utc", "match_abbr", "match_date", "distance"
    )


class DailyProfiles(Table):
    """Table of typical daily PM2.5 profiles: one row per ``cluster``, with its mean shape and day count."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "cluster int, days bigint, mean_shape array<double>"
        )

    def learn(
        self, star: StarSchema, num_clusters: int = 4, seed: int = 1
    ) -> DataFrame:
        """Cluster all complete days by k-means and store the profiles.

        A day's shape is its curve minus its ``level``, the curve's mean. Returns each day with its
        level, its cluster and the ``distance`` from its shape to the cluster centroid.
        """
        with_level_df = get_complete_days(star).withColumn(
            "level", expr("aggregate(curve, 0D, (sum, x) -> sum + x) / 24")
        )
        days_df = checkpoint(
            with_level_df.selectExpr(
                "abbr", "date_utc", "level", "transform(curve, x -> x - level) AS shape"
            )
        )
        clustered_df = _assign_clusters(days_df, num_clusters, seed)
        mean_shape = expr(
            f"array({', '.join(f'avg(shape[{hour}])' for hour in range(24))}) AS mean_shape"
        )
        self.replace(
            clustered_df.groupBy("cluster").agg(count("*").alias("days"), mean_shape)
        )
        distance_sql = "sqrt(aggregate(zip_with(shape, mean_shape, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
        with_profile_df = clustered_df.join(broadcast(self.read()), "cluster")
        return with_profile_df.selectExpr(
            "abbr", "date_utc", "level", "cluster", f"{distance_sql} AS distance"
        )


def _assign_clusters(days_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster`` by k-means, stopping when centroids move less than 0.5% of the shapes' standard deviation."""
    variance_sql = " + ".join(f"var_pop(shape[{hour}])" for hour in range(24))
    distinct_count_sql = "hll_sketch_estimate(hll_sketch_agg(xxhash64(shape)))"
    stddev, num_shapes = days_df.selectExpr(
        f"sqrt({variance_sql})", distinct_count_sql
    ).first()
    # k-means fails if k exceeds the number of distinct shapes. The HLL sketch is exact at such low cardinality.
    if min(num_clusters, num_shapes) < 2:
        return days_df.withColumn("cluster", lit(0))
    features_df = days_df.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=min(num_clusters, num_shapes),
        initSteps=num_clusters - 1,
        tol=stddev / 200,
        maxIter=100,
        seed=seed,
    )
    return kmeans.setPredictionCol("cluster").fit(features_df).transform(features_df)
