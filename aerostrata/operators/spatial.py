"""Exact neighbour search on the globe using equi-joins on a 3D grid.

Points are stored in a struct column ``at``, built by :func:`aerostrata.functions.globe.to_unit_vector`.
Cities are spatially clustered, so none of these operators assumes that a cell holds few points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    sequence,
    sort_array,
    struct,
)

from aerostrata.frames import checkpoint
from aerostrata.functions.globe import (
    AXES,
    grid_cell,
    chord_distance,
    km_to_chord,
    distance_km,
    norm,
    z_order,
)
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.numbering import with_sorted_sequence
from aerostrata.operators.timelines import split_into_overlapping_blocks
from aerostrata.session import task_count

MAX_POINTS_PER_CELL = 256

# Cell size ratio between successive grid levels in the nearest neighbour search.
_ZOOM_FACTOR = 4
_CURVE_BLOCK_SIZE = 4096


def _probe(
    points: DataFrame, radius: Column | float, cell_size: Column | float
) -> DataFrame:
    """Explode each point into one row per grid ``cell`` that may lie within ``radius`` of it."""
    for axis in AXES:
        bounds = (
            floor((col(f"at.{axis}") + offset) / cell_size)
            for offset in (-radius, radius)
        )
        points = points.withColumn(axis, explode(sequence(*bounds)))
    return points.withColumn("cell", struct(*AXES)).drop(*AXES)


def _find_candidate_pairs(
    points: DataFrame, radius: float, cell_limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each point with a superset of the points in its group within ``radius`` on every axis, as ``other``.

    Dense cells are salted into shards of about ``cell_limit`` points. The partition count is explicit
    because adaptive query execution would coalesce partitions by input size rather than output size.
    """
    join_key = [*group_cols, "cell"]
    indexed = points.select(
        *group_cols,
        struct(*points.columns).alias("other"),
        grid_cell("at", 2 * radius).alias("cell"),
    )
    shard_counts = indexed.groupBy(*join_key).agg(
        ceil(count("*") / cell_limit).alias("shards")
    )
    build_side = indexed.join(shard_counts, join_key).selectExpr(
        *join_key, "other", "pmod(xxhash64(other), shards) AS shard"
    )
    probe_side = _probe(points, radius, 2 * radius).join(shard_counts, join_key)
    return (
        probe_side.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        .repartition(task_count(points.sparkSession), *join_key, "shard")
        .join(build_side.hint("shuffle_hash"), [*join_key, "shard"])
        .select(*points.columns, "other")
    )


def find_pairs_within_radius(
    points: DataFrame, radius_km: float, cell_limit: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """Pair each point with every point within ``radius_km``, including itself, adding ``other`` and ``distance_km``.

    The cost is proportional to the output size.
    """
    pairs = _find_candidate_pairs(points, km_to_chord(radius_km), cell_limit)
    return pairs.withColumn("distance_km", distance_km("at", "other.at")).filter(
        col("distance_km") <= radius_km
    )


def _voxel_size(radius_km: float) -> float:
    return km_to_chord(radius_km) / math.sqrt(3)


def voxel_id(
    point_col: str, radius_km: float, group_cols: Sequence[str] = ()
) -> Column:
    """Return the ID of a point's voxel, a cube sized so that any two points in it are within ``radius_km``."""
    cell = grid_cell(point_col, _voxel_size(radius_km))
    return concat_ws(":", *(cell[axis] for axis in AXES), *group_cols)


def _build_bounding_boxes(
    points: DataFrame, radius_km: float, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Split each voxel in Z-order into bounding boxes of up to ``size`` points, with corners ``at`` and ``high``."""
    encoded = points.withColumns(
        {"patch": voxel_id("at", radius_km, group_cols), "code": z_order("at")}
    )
    sorted_points, _ = with_sorted_sequence(encoded, ["patch", "code", "at"], "step")
    corners = [
        struct(*(agg_func(f"at.{axis}").alias(axis) for axis in AXES)).alias(name)
        for name, agg_func in (("at", F.min), ("high", F.max))
    ]
    agg_exprs = [
        F.sum("weight").alias("weight"),
        collect_list(struct("at", "weight")).alias("places"),
    ]
    segments = sorted_points.groupBy(
        *group_cols, "patch", expr(f"step div {size} AS stretch")
    )
    return checkpoint(
        segments.agg(F.min("step").alias("box"), *corners, *agg_exprs).drop("stretch")
    )


def _sum_box_weights(
    radius: float, boxes: pa.ListArray, other_boxes: pa.ListArray
) -> pa.ListArray:
    """For each point in each box, sum the weights of the paired box's points within ``radius``."""
    coords, other_coords = (
        [axis.to_numpy() for axis in side.values.field("at").flatten()]
        for side in (boxes, other_boxes)
    )
    weights = other_boxes.values.field("weight").to_numpy()
    totals = np.zeros(len(boxes.values), np.int64)
    slices = (
        starmap(slice, pairwise(side.offsets.to_pylist()))
        for side in (boxes, other_boxes)
    )
    for box_slice, other_slice in zip(*slices, strict=True):
        squared_distances = sum(
            np.square(a[box_slice, None] - b[other_slice])
            for a, b in zip(coords, other_coords, strict=True)
        )
        totals[box_slice] = (np.sqrt(squared_distances) <= radius) @ weights[
            other_slice
        ]
    return pa.ListArray.from_arrays(boxes.offsets, totals)


def sum_weights_within_radius(
    points: DataFrame,
    radius_km: float,
    group_cols: Sequence[str] = (),
    cell_limit: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Sum the ``weight`` within ``radius_km`` of each point by voxel (``patch``), keeping only positive totals.

    ``points`` has one row per ``group_cols`` and location; groups are independent. Points are bucketed into bounding
    boxes of up to ``cell_limit``. Most box pairs are entirely in or out of range and are resolved at box level.
    Only the rest are compared point by point, in bounded units of work distributed across all tasks.
    """
    radius = km_to_chord(radius_km)
    num_partitions = task_count(points.sparkSession)
    boxes = _build_bounding_boxes(points, radius_km, group_cols, cell_limit)
    min_distance = norm(
        "greatest(other.at.{0} - high.{0}, at.{0} - other.high.{0}, 0D)"
    )
    max_distance = norm("greatest(other.high.{0} - at.{0}, high.{0} - other.at.{0})")
    candidates = _find_candidate_pairs(
        boxes.drop("places"), radius + _voxel_size(radius_km), cell_limit, group_cols
    ).filter(min_distance <= radius)
    pair_cols = [
        "box",
        col("other.box").alias("other_box"),
        "other.patch",
        "other.weight",
    ]
    pairs = checkpoint(
        candidates.select(*pair_cols, (max_distance <= radius).alias("whole"))
    )
    box_points = boxes.select(*group_cols, "box", "places")
    fully_in_range = (
        pairs.filter("whole")
        .groupBy("box", "patch")
        .agg(F.sum("weight").alias("weight"))
        .join(box_points, "box")
    )
    sum_weights_udf = arrow_udf(
        lambda left, right: _sum_box_weights(radius, left, right), "array<bigint>"
    ).asNondeterministic()
    partly_in_range = (
        pairs.filter("NOT whole")
        .join(
            box_points.selectExpr("box AS other_box", "places AS others"), "other_box"
        )
        .repartition(num_partitions, "box")
        .join(box_points.hint("shuffle_hash"), "box")
        .select(
            *group_cols,
            "patch",
            "places.at",
            sum_weights_udf("places", "others").alias("weight"),
        )
        .select(*group_cols, "patch", inline(arrays_zip("at", "weight")))
    )
    subtotals = partly_in_range.union(
        fully_in_range.select(*group_cols, "patch", explode("places.at"), "weight")
    )
    return (
        subtotals.groupBy(*group_cols, "at", "patch")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )


def _compute_search_radii(points: DataFrame, id_col: str, k: int) -> DataFrame:
    """Return a ``radius`` for each distinct point that is guaranteed to contain its ``k`` nearest neighbours.

    Any ``k`` points give an upper bound, and a point's neighbours on a space-filling curve give a
    tight one. The radius is padded by about a metre to include points that tie after rounding.
    """
    sorted_points, _ = with_sorted_sequence(
        points.withColumn("code", z_order("at")), ["code", "at", id_col], "step"
    )
    window = Window.partitionBy("block").orderBy("step").rowsBetween(-k, k)
    blocks = split_into_overlapping_blocks(
        sorted_points, "step", _CURVE_BLOCK_SIZE, k, k
    ).withColumn("near", collect_list("at").over(window))
    squared_distance_sql = " + ".join(f"pow(at.{axis} - to.{axis}, 2)" for axis in AXES)
    upper_bound = expr(
        f"sqrt(array_max(slice(sort_array(transform(near, to -> {squared_distance_sql})), 1, {k + 1})))"
    )
    return (
        blocks.filter("own")
        .groupBy("at")
        .agg((F.min(upper_bound) + km_to_chord(0.0011)).alias("radius"))
    )


def find_nearest_neighbours(points: DataFrame, id_col: str, k: int) -> DataFrame:
    """Return each point's ``k`` nearest neighbours at any distance: ``other``, ``metres`` and 1-based rank ``place``.

    Distances are rounded to whole metres, with ties broken by the lowest ``id_col``. Each point searches a grid
    sized to its own radius, so dense clusters use small cells and isolated points use large ones, all in one
    join. Among points at the same location, only the first ``k + 1`` can be returned as neighbours.
    """
    candidates = checkpoint(
        keep_first(points.select(id_col, "at"), ["at"], [id_col], k + 1)
    )
    cell_size = F.pow(lit(_ZOOM_FACTOR), ceil(log(float(_ZOOM_FACTOR), "radius")))
    query_points = checkpoint(
        _compute_search_radii(candidates, id_col, k).withColumn("side", cell_size)
    )
    cell_sizes = [
        lit(cell_size)
        for (cell_size,) in query_points.select("side").distinct().collect()
    ]
    grid_levels = explode(array(*cell_sizes).cast("array<double>")).alias("side")
    candidates_by_level = candidates.select(
        col(id_col).alias("other"), col("at").alias("to"), grid_levels
    )
    pairs_in_range = (
        _probe(query_points, col("radius"), col("side"))
        .join(
            candidates_by_level.withColumn("cell", grid_cell("to", col("side"))),
            ["side", "cell"],
        )
        .filter(chord_distance("at", "to") <= col("radius"))
        .select(
            "at", "other", floor(distance_km("at", "to") * 1000 + 0.5).alias("metres")
        )
    )
    top_candidates = (
        keep_first(pairs_in_range, ["at"], ["metres", "other"], k + 1)
        .groupBy("at")
        .agg(sort_array(collect_list(struct("metres", "other"))).alias("shortlist"))
    )
    neighbours_sql = f"posexplode(slice(filter(shortlist, entry -> entry.other <> {id_col}), 1, {k})) AS (index, entry)"
    return (
        points.join(top_candidates, "at")
        .selectExpr(id_col, neighbours_sql)
        .selectExpr(id_col, "index + 1 AS place", "entry.*")
    )
