"""Spatial analyses: nearest neighbours, feed correlation, region clustering and regional pollution episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    map_from_entries,
    struct,
    try_element_at,
)

from aerostrata.analytics.reports import BAD_DAY_AQI
from aerostrata.frames import checkpoint
from aerostrata.functions.globe import to_unit_vector
from aerostrata.functions.measures import pearson
from aerostrata.operators.components import connected_components
from aerostrata.operators.skew import join_group_stats
from aerostrata.operators.spatial import (
    MAX_POINTS_PER_CELL,
    find_nearest_neighbours,
    find_pairs_within_radius,
    voxel_id,
    sum_weights_within_radius,
)
from aerostrata.operators.star import StarSchema
from aerostrata.session import task_count

NEIGHBOUR_KM = 50.0


def nearest_cities(registry: DataFrame, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours, for use as fallbacks and cross-checks for its feed."""
    points = registry.select("abbr", to_unit_vector("lat", "lon").alias("at"))
    neighbours = find_nearest_neighbours(points, "abbr", k)
    return neighbours.selectExpr(
        "abbr",
        "place AS neighbour_no",
        "other AS neighbour_abbr",
        "metres AS distance_m",
    )


def neighbour_correlation(
    star: StarSchema,
    radius_km: float = NEIGHBOUR_KM,
    cell_limit: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Compute the PM2.5 correlation of each city pair within ``radius_km``, over the minutes they have in common.

    Each city-day is packed into a map of at most 1,440 values, so the joins shuffle one row per day
    rather than per fact, and high-volume cities cause no skew. The pairs are small but fan out
    heavily, so they are repartitioned to an explicit partition count before joining the daily maps.
    """
    points = star.cities.select(
        "ville_id", "abbr", to_unit_vector("latitude", "longitude").alias("at")
    )
    pairs = (
        find_pairs_within_radius(points, radius_km, cell_limit)
        .filter("abbr < other.abbr")
        .selectExpr(
            "abbr AS abbr_a",
            "other.abbr AS abbr_b",
            "distance_km",
            "ville_id AS a",
            "other.ville_id AS b",
        )
    )
    values_by_time = map_from_entries(collect_list(struct("heure_id", "pm2_5"))).alias(
        "day"
    )
    daily_maps = (
        star.facts.filter("pm2_5 >= 0")
        .groupBy("ville_id", "date_id")
        .agg(values_by_time)
    )
    pair_columns = ["abbr_a", "abbr_b", "distance_km"]
    return (
        pairs.repartition(task_count(pairs.sparkSession), "a")
        .join(daily_maps.toDF("a", "date_id", "day_a").hint("merge"), "a")
        .join(daily_maps.toDF("b", "date_id", "day_b"), ["b", "date_id"])
        .select(*pair_columns, "day_b", explode("day_a").alias("heure_id", "x"))
        .select(*pair_columns, "x", try_element_at("day_b", "heure_id").alias("y"))
        .filter("y IS NOT NULL")
        .groupBy(*pair_columns)
        .agg(count("*").alias("shared"), pearson("x", "y").alias("correlation"))
    )


def city_regions(
    registry: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    cell_limit: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return each city's ``region``, the region's size and the city's number of direct neighbours (``links``).

    A region is a connected component in which edges join cities at most ``radius_km`` apart. All cities in
    a voxel are connected, so the graph uses voxels as nodes and its size is bounded by the Earth's surface.
    """
    cities = registry.select("abbr", to_unit_vector("lat", "lon").alias("at"))
    locations = cities.groupBy("at").agg(count("*").alias("weight"))
    neighbour_weights = checkpoint(
        sum_weights_within_radius(
            locations, radius_km, cell_limit=cell_limit
        ).withColumn("node", voxel_id("at", radius_km))
    )
    components = connected_components(
        neighbour_weights.selectExpr("node AS a", "patch AS b").distinct()
    )
    degrees = neighbour_weights.groupBy("at", "node").agg(
        (F.sum("weight") - 1).alias("links")
    )
    members = checkpoint(cities.join(degrees.join(components, "node"), "at"))
    regions = members.groupBy("component").agg(
        F.min("abbr").alias("region"), count("*").alias("region_size")
    )
    labelled = join_group_stats(members, regions, ["component"], "region_size")
    return labelled.select("abbr", "region", "region_size", "links")


def regional_episodes(
    star: StarSchema,
    radius_km: float = NEIGHBOUR_KM,
    cell_limit: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Assign each polluted city-day to an episode: a connected component over nearby cities and consecutive dates."""
    bad_days = star.daily_aqi().filter(col("aqi_total") >= col("facts") * BAD_DAY_AQI)
    with_coordinates = star.with_city(bad_days, "abbr", "latitude", "longitude")
    node = voxel_id("at", radius_km, ["date_utc"])
    city_days = checkpoint(
        with_coordinates.select(
            "abbr", "date_utc", to_unit_vector("latitude", "longitude").alias("at")
        ).withColumn("node", node)
    )
    locations = city_days.groupBy("date_utc", "at").agg(count("*").alias("weight"))
    spatial_edges = sum_weights_within_radius(
        locations, radius_km, ["date_utc"], cell_limit
    ).select(node.alias("a"), col("patch").alias("b"))
    shifted_days = city_days.select(
        "abbr", date_sub("date_utc", 1).alias("date_utc"), col("node").alias("b")
    )
    temporal_edges = city_days.join(shifted_days, ["abbr", "date_utc"]).selectExpr(
        "node AS a", "b"
    )
    members = checkpoint(
        city_days.join(
            connected_components(spatial_edges.union(temporal_edges).distinct()), "node"
        )
    )
    episodes = members.groupBy("component").agg(
        expr("min(struct(date_utc AS episode_date, abbr AS episode_abbr)) AS origin"),
        count("*").alias("city_days"),
        count_distinct("abbr").alias("cities"),
    )
    labelled = join_group_stats(members, episodes, ["component"], "city_days")
    return labelled.select("abbr", "date_utc", "origin.*", "city_days", "cities")
