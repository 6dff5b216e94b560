"""Group near-duplicate embeddings using cross-polytope LSH with exact verification of candidate pairs.

1. Identical vectors are deduplicated, and the number of copies is stored as the vector's weight.
2. Each vector has one home bucket per hash table and probes several buckets. A pair is a candidate when the
   vector with the smaller id probes the other's home bucket.
3. Vectors in a skewed bucket that lie within half the threshold angle of its centroid are all linked, by the
   triangle inequality. The links in such a clique are counted in linear time, without enumerating pairs.
4. Buckets are split into tiles of bounded size. Sketches are compared within each tile, and full vectors are joined
   in only for the remaining candidates. A pair is verified in the first table that finds it, so it is counted once.

Tiles emit no pair lists, only each vector's link count and one edge that preserves connectivity. A larger corpus
needs more tables. They are searched in passes, and each pass's shuffle files are freed before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from aerostrata.frames import union_all
from aerostrata.llm.arrays import sizes_to_offsets, members, batch_slices
from aerostrata.llm.components import connected_components
from aerostrata.llm.cross_polytope import (
    HASH_SCHEMA,
    CrossPolytope,
    as_matrix,
    batch_by_length,
    cosine_similarities,
)
from aerostrata.llm.tables import materialize, materialize_with_metrics
from aerostrata.llm.texts import limit_arrow_batch_size
from aerostrata.operators.dedup import keep_first
from aerostrata.session import task_count

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.999

# Approximate vectors per block. A tile holds up to two blocks, and a bucket larger than one block is skewed.
BLOCK_MEMBERS = 256

# Probe budget per vector in each pass. A pass covers as many tables as fit the budget, and at least one.
PROBES_PER_PASS = 16

_ROUNDING_TOLERANCE = 1e-9
_PAIRS_PER_BATCH = 2**18
_TILE_KEY = ["bucket", "table", "left_block", "right_block"]
_MEMBER_COLUMNS = ["id", "clique", "block", "resides", "sketch"]
_LINK_SUMMARY_SCHEMA = "id bigint, links bigint, anchor bigint"

Batches = Iterator[pa.RecordBatch]
Pairs = tuple[np.ndarray, np.ndarray]


def _candidate_pairs(family: CrossPolytope, tiles: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield flattened indices of (probing, home-bucket) member pairs that share a tile and have similar sketches."""
    tile_idx = tiles["members"].value_parent_indices().to_numpy()
    flat_members = tiles["members"].flatten()
    ids, cliques, blocks = (
        flat_members.field(name).to_numpy() for name in ("id", "clique", "block")
    )
    sketches = np.frombuffer(
        b"".join(flat_members.field("sketch").to_pylist()), np.uint64
    ).reshape(len(flat_members), -1)
    partner_block = (tiles["left_block"].to_numpy() + tiles["right_block"].to_numpy())[
        tile_idx
    ] - blocks
    home_members = np.flatnonzero(flat_members.field("resides"))
    offsets = sizes_to_offsets(
        np.bincount(tile_idx[home_members], minlength=len(tiles))
    )
    pair_counts = np.diff(offsets)[tile_idx]
    for chunk in batch_slices(pair_counts, _PAIRS_PER_BATCH):
        member_idx, position = members(pair_counts[chunk])
        probe = member_idx + chunk.start
        other = home_members[offsets[tile_idx[probe]] + position]
        is_eligible = (
            (ids[probe] < ids[other])
            & (cliques[probe] != cliques[other])
            & (blocks[other] == partner_block[probe])
        )
        probe = probe[is_eligible]
        other = other[is_eligible]
        is_similar = (
            np.bitwise_count(sketches[probe] ^ sketches[other]).sum(axis=1)
            <= family.sketch_reach
        )
        yield probe[is_similar], other[is_similar]


def _members_with_candidates(family: CrossPolytope, batches: Batches) -> Batches:
    for tiles in batches:
        flat_members = tiles["members"].flatten()
        has_candidate = np.zeros(len(flat_members), bool)
        for probe, other in _candidate_pairs(family, tiles):
            has_candidate[probe] = has_candidate[other] = True
        tile_keys = tiles.select(_TILE_KEY).take(
            tiles["members"].value_parent_indices()
        )
        yield tile_keys.append_column("member", flat_members).filter(has_candidate)


def _drop_seen_pairs(
    cells: np.ndarray, tables: np.ndarray, probe: np.ndarray, other: np.ndarray
) -> Pairs:
    """Drop pairs already found in an earlier hash table."""
    for earlier_table in range(tables[probe].max(initial=0)):
        is_new = (tables[probe] <= earlier_table) | (
            cells[probe, earlier_table] != cells[other, earlier_table, :1]
        ).all(axis=1)
        probe, other = probe[is_new], other[is_new]
    return probe, other


def _pair_cosines(ones: pa.Array, others: pa.Array) -> pa.Array:
    cosines = np.empty(len(ones))
    for rows in batch_by_length(ones):
        cosines[rows] = cosine_similarities(
            as_matrix(ones.take(rows)), as_matrix(others.take(rows))
        )
    return pa.array(cosines)


def _verify_pairs(
    vectors: pa.Array, threshold: float, probe: np.ndarray, other: np.ndarray
) -> Pairs:
    is_linked = np.zeros(len(probe), bool)
    for chunk in batch_slices(
        vectors.value_lengths().to_numpy()[probe], _PAIRS_PER_BATCH
    ):
        is_linked[chunk] = (
            _pair_cosines(
                vectors.take(probe[chunk]), vectors.take(other[chunk])
            ).to_numpy()
            >= threshold
        )
    return probe[is_linked], other[is_linked]


def _merge_components(
    anchors: np.ndarray, probe: np.ndarray, other: np.ndarray
) -> None:
    """Update ``anchors`` in place so that connected members share their component's smallest anchor."""
    while (unmerged := anchors[probe] != anchors[other]).any():
        probe, other = probe[unmerged], other[unmerged]
        np.minimum.at(
            anchors,
            np.maximum(anchors[probe], anchors[other]),
            np.minimum(anchors[probe], anchors[other]),
        )
        while (anchors[anchors] != anchors).any():
            anchors[:] = anchors[anchors]


def _links_in_tiles(family: CrossPolytope, batches: Batches) -> Batches:
    for tiles in batches:
        flat_members = tiles["members"].flatten()
        ids = flat_members.field("id").to_numpy()
        weights = flat_members.field("weight").to_numpy()
        cells = (
            flat_members.field("cells")
            .flatten()
            .to_numpy()
            .reshape(len(flat_members), family.tables, family.probes)
        )
        tables = tiles["table"].take(tiles["members"].value_parent_indices()).to_numpy()
        links = np.zeros(len(flat_members), np.int64)
        anchors = np.arange(len(flat_members))
        for pairs in _candidate_pairs(family, tiles):
            probe, other = _verify_pairs(
                flat_members.field("vector"),
                family.threshold,
                *_drop_seen_pairs(cells, tables, *pairs),
            )
            np.add.at(links, probe, weights[other])
            np.add.at(links, other, weights[probe])
            _merge_components(anchors, probe, other)
        yield pa.record_batch(
            [ids, links, ids[anchors]], ["id", "links", "anchor"]
        ).filter(links > 0)


def _plan_passes(family: CrossPolytope, probes_per_pass: int) -> list[range]:
    tables = range(family.tables)
    tables_per_pass = max(probes_per_pass // family.probes, 1)
    return [
        tables[start : start + tables_per_pass] for start in tables[::tables_per_pass]
    ]


def _explode_probes(
    index: DataFrame, family: CrossPolytope, table_range: range
) -> DataFrame:
    """Return one row per vector and probed ``bucket`` in ``table_range``. ``resides`` marks the home bucket."""
    cells = F.slice(
        "cells", table_range.start * family.probes + 1, len(table_range) * family.probes
    )
    probes = index.select("*", posexplode(cells).alias("slot", "cell"))
    table = expr(f"{table_range.start} + int(slot div {family.probes})")
    is_home = col("slot") % family.probes == 0
    return probes.withColumns(
        {"table": table, "bucket": xxhash64("scope", table, "cell"), "resides": is_home}
    )


def _max_abs_component(vector: Column) -> Column:
    return greatest(array_max(vector), -array_min(vector))


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all components are finite and at least one is nonzero. Spark orders NaN above all other numbers."""
    return (
        (size(array_compact(vector)) == size(vector))
        & (_max_abs_component(vector) > 0)
        & (_max_abs_component(vector) < math.inf)
    )


def _bucket_centroids(vectors: DataFrame, bucket_key: list[str]) -> DataFrame:
    """Sum the scaled vectors per ``bucket_key``. Each axis is summed as integers, so row order has no effect."""
    scaled = vectors.withColumn("scale", _max_abs_component(col("vector")))
    components = scaled.select(
        *bucket_key, "scale", posexplode("vector").alias("axis", "value")
    )
    sums = components.groupBy(*bucket_key, "axis").agg(
        expr("double(sum(bigint(value / scale * 65536))) AS total")
    )
    centroids = sums.groupBy(*bucket_key).agg(
        expr("sort_array(collect_list(struct(axis, total))).total AS centre")
    )
    return materialize(centroids.filter(_is_finite_nonzero(col("centre"))), "centres")


def _find_skewed_buckets(
    index: DataFrame, family: CrossPolytope, passes: list[range], block_members: int
) -> dict[range, DataFrame]:
    """Return the ``bucket`` and ``size`` of skewed buckets, keyed by pass. Passes without skew are omitted."""
    skewed_by_pass = {}
    for table_range in passes:
        sizes = (
            _explode_probes(index, family, table_range)
            .groupBy("bucket")
            .agg(F.count("*").alias("size"))
        )
        skewed_buckets, (count,) = materialize_with_metrics(
            sizes.filter(f"size > {block_members}"), "crowds", "count(*)"
        )
        if count:
            skewed_by_pass[table_range] = skewed_buckets
    return skewed_by_pass


def _largest_bucket_per_id(visits: DataFrame) -> DataFrame:
    """Return the ``size`` and ``bucket`` of the largest bucket probed by each ``id``."""
    largest = visits.groupBy("id").agg(F.max(struct("size", "bucket")).alias("top"))
    return materialize(largest.select("id", "top.*"), "choices")


def _clique_links(
    index: DataFrame, skewed_by_pass: dict[range, DataFrame], family: CrossPolytope
) -> DataFrame:
    """Return ``_LINK_SUMMARY_SCHEMA`` rows for vectors near the centroid of the largest skewed bucket they probe."""
    largest_by_pass = (
        _largest_bucket_per_id(
            _explode_probes(index, family, table_range).join(
                skewed_by_pass[table_range], "bucket"
            )
        )
        for table_range in skewed_by_pass
    )
    largest_buckets = _largest_bucket_per_id(union_all(largest_by_pass))
    assigned = index.join(largest_buckets, "id").select(
        "id", "weight", "scope", "bucket", "vector"
    )
    bucket_key = ["scope", "bucket"]
    similarity = arrow_udf(_pair_cosines, "double").asNondeterministic()(
        "vector", "centre"
    )
    scored = assigned.join(_bucket_centroids(assigned, bucket_key), bucket_key).select(
        *bucket_key, "id", "weight", similarity.alias("cosine")
    )
    clique_members = materialize(
        scored.filter(
            col("cosine")
            > math.cos(math.acos(family.threshold) / 2) + _ROUNDING_TOLERANCE
        ),
        "cores",
    )
    totals = materialize(
        clique_members.groupBy(*bucket_key).agg(
            F.sum("weight").alias("total"), F.min("id").alias("anchor")
        ),
        "cliques",
    )
    return materialize(
        clique_members.join(totals, bucket_key).selectExpr(
            "id", "total - weight AS links", "anchor"
        ),
        "clique-links",
    )


def _block_layouts(
    visits: DataFrame, skewed_buckets: DataFrame, block_members: int
) -> DataFrame:
    """Count the blocks per skewed bucket: ``pure_blocks`` for its ``largest`` clique, ``mixed_blocks`` for the rest."""
    clique_sizes = (
        visits.join(skewed_buckets, "bucket", "left_semi")
        .groupBy("bucket", "clique")
        .count()
    )
    totals = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("top"), F.sum("count").alias("size")
    )
    layouts = totals.selectExpr(
        "bucket",
        "top.clique AS largest",
        f"int(ceil(top.count / {block_members})) AS pure_blocks",
        f"int(ceil((size - top.count) / {block_members})) AS mixed_blocks",
    )
    return materialize(layouts, "layouts")


def _replicate_to_tiles(visits: DataFrame) -> DataFrame:
    """Assign each probe a ``block`` and replicate it to that block's tiles. Two pure blocks are never paired."""
    block_expr = "if(clique = largest, mixed_blocks + pmod(hash(id), pure_blocks), pmod(hash(id), mixed_blocks))"
    partner_count_expr = "mixed_blocks + if(clique = largest, 0, pure_blocks)"
    with_layout = visits.fillna({"mixed_blocks": 1, "pure_blocks": 0}).filter(
        "mixed_blocks > 0"
    )
    replicated = with_layout.selectExpr(
        "*",
        f"{block_expr} AS block",
        f"explode(sequence(0, {partner_count_expr} - 1)) AS partner",
    )
    return replicated.selectExpr(
        "*",
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    )


def _gathered(visits: DataFrame, tile: list[str], member: list[str]) -> DataFrame:
    # Cost scales with the number of pairs rather than bytes, so Spark must not coalesce these partitions.
    partitioned = visits.select(*tile, *member).repartition(
        task_count(visits.sparkSession), *tile
    )
    tiles = partitioned.groupBy(*tile).agg(
        collect_list(struct(*member)).alias("members")
    )
    return tiles.filter(
        "size(members) > 1 AND array_contains(members.resides, true)"
    ).select(*_TILE_KEY, "members")


def _assign_tiles(
    visits: DataFrame, skewed_buckets: DataFrame | None, block_members: int
) -> DataFrame:
    """Assign the probes of one pass to tiles. Without ``skewed_buckets``, each bucket is a single tile."""
    if skewed_buckets is None:
        return visits.withColumns(
            dict.fromkeys(["block", "left_block", "right_block"], lit(0))
        )
    return _replicate_to_tiles(
        visits.join(
            _block_layouts(visits, skewed_buckets, block_members), "bucket", "left"
        )
    )


def _find_tile_links(
    visits: DataFrame, index: DataFrame, family: CrossPolytope
) -> DataFrame:
    """Return link summaries per tile. Candidates are materialized so sketches and vectors are not shuffled together."""
    sketch_tiles = _gathered(visits, _TILE_KEY, _MEMBER_COLUMNS)
    member_schema = sketch_tiles.select(
        *_TILE_KEY, explode("members").alias("member")
    ).schema
    candidates = sketch_tiles.mapInArrow(
        partial(_members_with_candidates, family), member_schema
    ).select(*_TILE_KEY, "member.*")
    with_vectors = materialize(candidates, "suspects").join(index.drop("sketch"), "id")
    vector_tiles = _gathered(
        with_vectors,
        [*_TILE_KEY, "scope"],
        [*_MEMBER_COLUMNS, "weight", "cells", "vector"],
    )
    return materialize(
        vector_tiles.mapInArrow(partial(_links_in_tiles, family), _LINK_SUMMARY_SCHEMA),
        "links",
    )


def _find_all_links(
    index: DataFrame, family: CrossPolytope, block_members: int, probes_per_pass: int
) -> DataFrame:
    """Return rows of a vector's ``id``, a partial weighted count of its ``links``, and a connected ``anchor``."""
    passes = _plan_passes(family, probes_per_pass)
    skewed_by_pass = _find_skewed_buckets(index, family, passes, block_members)
    link_summaries = []
    labelled = index.withColumn("clique", col("id"))
    if skewed_by_pass:
        cliques = _clique_links(index, skewed_by_pass, family)
        labelled = index.join(cliques.drop("links"), "id", "left").withColumn(
            "clique", coalesce("anchor", "id")
        )
        link_summaries.append(cliques)
    for table_range in passes:
        link_summaries.append(
            _find_tile_links(
                _assign_tiles(
                    _explode_probes(labelled, family, table_range),
                    skewed_by_pass.get(table_range),
                    block_members,
                ),
                index,
                family,
            )
        )
    return union_all(link_summaries)


def valid_vectors(
    df: DataFrame, key: str, vector: str, within: str | None
) -> DataFrame:
    """Return the ``id``, ``vector``, ``scope`` and ``digest`` of the rows eligible for linking."""
    label = col(within) if within else lit(0)
    renamed = df.select(col(key).cast("bigint"), label, vector).toDF(
        "id", "label", "vector"
    )
    return (
        renamed.filter("id IS NOT NULL AND label IS NOT NULL")
        .filter(_is_finite_nonzero(col("vector")))
        .selectExpr(
            "id",
            "vector",
            "struct(label, size(vector) AS length) AS scope",
            "struct(xxhash64(1, label, vector) AS high, xxhash64(2, label, vector) AS low) AS digest",
        )
    )


def embedding_groups(
    df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    block_members: int = BLOCK_MEMBERS,
    probes_per_pass: int = PROBES_PER_PASS,
) -> DataFrame:
    """Group near-duplicates, returning each row's integer ``key``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A pair exactly
    at the threshold is found with probability ``recall`` regardless of table size, and more similar pairs with
    higher probability. ``n_links`` counts the other vectors linked directly. ``component_id`` is the smallest key
    in the connected component, and the vector with that key is kept.

    Only vectors of equal length are compared. If ``within`` is set, they must also share a non-null value in that
    column. A vector that is null, empty or zero, or has a null or non-finite component, is never linked.
    Identical vectors are all linked. Rows with a duplicate key are represented by one of their vectors, chosen by
    hash, and get the same result. A row with a null key has no links or component, and is kept. Other columns are
    ignored, and empty input gives empty output. ``block_members`` controls task size and ``probes_per_pass``
    controls shuffle size.
    """
    limit_arrow_batch_size(df.sparkSession)
    valid = valid_vectors(df, key, vector, within)
    digests = materialize(
        valid.groupBy("id").agg(F.min("digest").alias("digest")), "digests"
    )
    representatives = digests.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    representatives, (count,) = materialize_with_metrics(
        representatives, "originals", "count(*)"
    )
    family = CrossPolytope.tuned(threshold, count, recall)

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return family.hashed(vectors)

    deduplicated = keep_first(valid, ["digest", "id"], ["id"]).join(
        representatives, ["digest", "id"]
    )
    hashed = deduplicated.withColumn(
        "hashed", arrow_udf(hash_vectors, HASH_SCHEMA)("vector")
    )
    index = materialize(
        hashed.select("id", "weight", "scope", "vector", "hashed.*"), "index"
    )
    link_summaries = _find_all_links(index, family, block_members, probes_per_pass)
    labels = connected_components(
        link_summaries.selectExpr("id AS a", "anchor AS b")
    ).toDF("id", "component")
    groups_by_digest = (
        representatives.join(
            link_summaries.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .join(labels, "id", "left")
        .selectExpr(
            "digest",
            "weight - 1 + zeroifnull(links) AS links",
            "coalesce(component, id) AS component",
        )
    )
    groups_by_key = materialize(
        digests.join(materialize(groups_by_digest, "judged"), "digest").drop("digest"),
        "groups",
    )
    component = coalesce("component", "id")
    return (
        df.select(col(key).cast("bigint").alias("id"))
        .join(groups_by_key, "id", "left")
        .select("id", zeroifnull("links"), component, col("id").eqNullSafe(component))
        .toDF(key, "n_links", "component_id", "kept")
    )
