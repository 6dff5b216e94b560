"""Group near-duplicate documents using MinHash LSH and connected components.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a signature band are assigned to the same bucket.
3. Each bucket member is compared with the bucket's most central member, the pivot. This connects most
   groups in time linear in their size, however large they are.
4. If a bucket still spans several components, the remaining cross-component pairs are compared too. The
   bucket is split into bounded-size tiles that are spread across tasks, and each tile emits only new edges.

A pair must pass the signature filter before its full shingle sets are shuffled and compared. Nothing is
capped: the components are the same as those from an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from aerostrata.frames import repartition_if_small
from aerostrata.llm.components import connected_components
from aerostrata.llm.minhash import SKETCH_SCHEMA, MinHash
from aerostrata.llm.tables import (
    unique_column_name,
    materialize,
    materialize_with_metrics,
)
from aerostrata.llm.texts import apply_text_udf
from aerostrata.session import task_count

# A tile has up to two blocks. Each block is sized to roughly this many members or shingles, whichever comes first.
BLOCK_MEMBERS = 128
BLOCK_SHINGLES = 1_000_000

_LINKS_SCHEMA = "a bigint, b bigint"
_TILE_KEY = ["bucket", "left_block", "right_block"]

Batches = Iterator[pa.RecordBatch]


def _decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def _verify_pairs(scheme: MinHash, batches: Batches) -> Batches:
    for pairs in batches:
        set_pairs = zip(
            _decode_shingle_sets(pairs["shingles_a"]),
            _decode_shingle_sets(pairs["shingles_b"]),
            strict=True,
        )
        yield pairs.select(["a", "b"]).filter(
            np.array([scheme.confirmed(a, [b])[0] for a, b in set_pairs], bool)
        )


class _Tile:
    """The members of one tile and their current component labels."""

    def __init__(self, scheme: MinHash, bucket: int, members: pa.StructArray):
        self.scheme = scheme
        self.band = bucket % scheme.bands
        self.members = members
        self.components = members.field("component").to_numpy().copy()

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left member with the later right members in other components that pass the signature filter.

        A pair that shares several bands is only yielded for the first of them.
        """
        signatures = self.scheme.as_matrix(self.members.field("signature"))
        left, right = (
            np.flatnonzero(self.members.field(side)) for side in ("is_left", "is_right")
        )
        for member in left:
            others = right[
                (right > member) & (self.components[right] != self.components[member])
            ]
            matches = signatures[others] == signatures[member]
            is_similar = self.scheme.plausible(matches)
            candidates = others[is_similar][
                self.scheme.first_shared_band(matches[is_similar]) == self.band
            ]
            if len(candidates):
                yield member, candidates

    def links(self) -> set[tuple[int, int]]:
        """Verify candidate pairs and return a minimal set of edges connecting the matching components."""
        shingle_sets = _decode_shingle_sets(self.members.field("shingles"))
        initial_labels = self.components.tolist()
        for member, candidates in self.candidates():
            verified = candidates[
                self.scheme.confirmed(
                    shingle_sets[member], [shingle_sets[other] for other in candidates]
                )
            ]
            if len(verified):
                labels_to_merge = self.components[[member, *verified]]
                self.components[np.isin(self.components, labels_to_merge)] = (
                    labels_to_merge.min()
                )
        return {
            (old, new)
            for old, new in zip(initial_labels, self.components.tolist(), strict=True)
            if old != new
        }


def _iter_tiles(scheme: MinHash, batch: pa.RecordBatch) -> Iterator[_Tile]:
    members = batch["members"].values
    ranges = pairwise(batch["members"].offsets.to_pylist())
    for bucket, (start, stop) in zip(batch["bucket"].to_pylist(), ranges, strict=True):
        yield _Tile(scheme, bucket, members[start:stop])


def _members_with_candidates(scheme: MinHash, batches: Batches) -> Batches:
    for batch in batches:
        masks = []
        for tile in _iter_tiles(scheme, batch):
            masks.append(np.zeros(len(tile.members), bool))
            for member, candidates in tile.candidates():
                masks[-1][member] = masks[-1][candidates] = True
        tile_keys = batch.select(_TILE_KEY).take(
            batch["members"].value_parent_indices()
        )
        yield tile_keys.append_column("member", batch["members"].flatten()).filter(
            np.concatenate(masks)
        )


def _links_in_tiles(scheme: MinHash, batches: Batches) -> Batches:
    for batch in batches:
        edges = [edge for tile in _iter_tiles(scheme, batch) for edge in tile.links()]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _shared_buckets(representatives: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the members of every LSH bucket with more than one member, along with the bucket's ``size``."""
    band = explode(sequence(lit(0), lit(scheme.bands - 1)))
    band_bytes = substring(
        "signature", col("band") * scheme.band_rows + 1, scheme.band_rows
    )
    # Encode the band in the bucket ID so it can be recovered as bucket % bands.
    bucket = pmod(
        xxhash64(band_bytes), lit(2**63 // scheme.bands - 1)
    ) * scheme.bands + col("band")
    banded = representatives.withColumn("band", band).select(
        bucket.alias("bucket"), "id", "n_shingles"
    )
    sizes = banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    return materialize(
        banded.join(materialize(sizes, "bucket-sizes"), "bucket"), "buckets"
    )


def _assign_pivots(shared: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pick each bucket's most central member as its ``pivot`` and return the other members tagged with it.

    Edited copies may match their original but not each other. The original shares the most buckets, so it is picked.
    """
    pivot = max_by("id", struct("centrality", "id")).alias("pivot")
    pivots = materialize(
        shared.join(centrality, "id").groupBy("bucket").agg(pivot), "pivots"
    )
    return materialize(shared.join(pivots, "bucket").filter("id <> pivot"), "members")


def _pivot_links(
    buckets: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return the verified edges between bucket members and their pivots.

    A member's shingle set is shuffled only if its signature passes, and a pivot's once rather than per pair.
    """

    def are_signatures_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            scheme.plausible(scheme.as_matrix(left) == scheme.as_matrix(right))
        )

    return (
        buckets.selectExpr("pivot AS a", "id AS b")
        .distinct()
        .join(candidates.selectExpr("id AS a", "signature AS signature_a"), "a")
        .join(
            candidates.selectExpr(
                "id AS b", "signature AS signature_b", "shingles AS shingles_b"
            ),
            "b",
        )
        .filter(
            arrow_udf(are_signatures_similar, "boolean").asNondeterministic()(
                "signature_a", "signature_b"
            )
        )
        .select("a", "b", "shingles_b")
        .join(candidates.selectExpr("id AS a", "shingles AS shingles_a"), "a")
        .mapInArrow(partial(_verify_pairs, scheme), _LINKS_SCHEMA)
    )


def _with_component(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    joined = df.join(labels, col(key) == col("node"), "left")
    return joined.withColumn("component", coalesce("component", key)).drop("node")


def _unresolved_tiles(
    buckets: DataFrame, labels: DataFrame, block_members: int
) -> DataFrame | None:
    """Return one row per tile member, covering each bucket's cross-component pairs, or None if none remain.

    The bucket's largest component gets dedicated blocks, numbered last, which are never paired with each
    other. A huge duplicate group with a few outliers therefore needs only one tile per block.
    """
    members = _with_component(buckets.filter("size > 2"), labels, "id")
    block_fraction = greatest(
        lit(1 / block_members), col("n_shingles") / BLOCK_SHINGLES
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(block_fraction).alias("room")
    )
    largest = F.max(struct("room", "component")).alias("largest")
    totals = component_sizes.groupBy("bucket").agg(
        largest, F.sum("room").alias("room"), count("*").alias("parts")
    )
    layouts = totals.filter("parts > 1").selectExpr(
        "bucket",
        "largest.component AS largest",
        "int(ceil(room - largest.room)) AS mixed_blocks",
        "int(ceil(largest.room)) AS pure_blocks",
    )
    layouts, (bucket_count,) = materialize_with_metrics(layouts, "layouts", "count(*)")
    if not bucket_count:
        return None
    block_sql = "if(component = largest, mixed_blocks + pmod(hash(id), pure_blocks), pmod(hash(id), mixed_blocks))"
    partner_sql = "explode(sequence(0, mixed_blocks + if(component = largest, 0, pure_blocks) - 1))"
    block_assignments = members.join(layouts, "bucket").withColumn(
        "block", expr(block_sql)
    )
    return block_assignments.withColumn("partner", expr(partner_sql)).selectExpr(
        "bucket",
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
        "block >= partner AS is_right",
        "block <= partner AS is_left",
        "id",
        "component",
    )


def _gathered(members: DataFrame, candidates: DataFrame, *columns: str) -> DataFrame:
    """Collect each tile's ``members`` into one row, left side first, with the given ``columns`` of ``candidates``."""
    member = struct("is_right", "is_left", "id", "component", *columns)
    enriched = members.join(candidates.select("id", *columns), "id")
    # Cost scales with pair count rather than data size, so AQE must not coalesce these partitions.
    repartitioned = enriched.repartition(task_count(members.sparkSession), *_TILE_KEY)
    return repartitioned.groupBy(*_TILE_KEY).agg(
        sort_array(collect_list(member)).alias("members")
    )


def _tile_links(
    members: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    signature_tiles = _gathered(members, candidates, "signature")
    member_schema = signature_tiles.select(
        *_TILE_KEY, explode("members").alias("member")
    ).schema
    filtered = signature_tiles.mapInArrow(
        partial(_members_with_candidates, scheme), member_schema
    )
    shingle_tiles = _gathered(
        filtered.select(*_TILE_KEY, "member.*").drop("signature"),
        candidates,
        "signature",
        "shingles",
    )
    return shingle_tiles.mapInArrow(partial(_links_in_tiles, scheme), _LINKS_SCHEMA)


def _shared_key_links(assignments: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return edges from each key with multiple distinct shingle sets to the representative of each set."""
    digest = xxhash64("digest")
    multi_set_keys = (
        sketches.groupBy("id")
        .agg((F.min(digest) < F.max(digest)).alias("varies"))
        .filter("varies")
    )
    return assignments.join(multi_set_keys, "id", "left_semi").select("id", "original")


def _find_components(
    texts: DataFrame,
    representatives: DataFrame,
    initial_edges: DataFrame,
    scheme: MinHash,
    block_members: int,
) -> DataFrame:
    shared = _shared_buckets(representatives, scheme)
    centrality = materialize(
        shared.groupBy("id").agg(F.sum("size").alias("centrality")), "centrality"
    )
    buckets = _assign_pivots(shared, centrality)
    shingles = apply_text_udf(scheme.shingle_sets, "binary", "text").alias("shingles")
    shingle_sets = texts.join(centrality, "id", "left_semi").select("id", shingles)
    candidates = materialize(
        shingle_sets.join(representatives.select("id", "signature"), "id").distinct(),
        "suspects",
    )
    labels = connected_components(
        _pivot_links(buckets, candidates, scheme).union(initial_edges)
    )
    members = _unresolved_tiles(buckets, labels, block_members)
    if members is None:
        return labels
    tile_edges, (edge_count,) = materialize_with_metrics(
        _tile_links(members, candidates, scheme), "links", "count(*)"
    )
    if not edge_count:
        return labels
    merged = connected_components(tile_edges)
    relabelled = _with_component(
        labels.toDF("id", "earlier"), merged, "earlier"
    ).select("id", "component")
    return materialize(merged.union(relabelled).distinct(), "labels")


def duplicate_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Group near duplicates, returning each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in the connected component, and the document with that key is kept.
    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated. Rows
    that share a key are treated as one document, which can match on any of its texts. A row with a null key
    cannot appear in an edge, so it has no component and is kept. Other columns are ignored, and empty input
    returns no rows. ``block_members`` controls task size and does not affect the result.
    """
    texts = docs.select(col(key).cast("bigint").alias("id"), col(text).alias("text"))
    sketched = repartition_if_small(texts, "id").select(
        "id", apply_text_udf(scheme.sketches, SKETCH_SCHEMA, "text").alias("sketch")
    )
    sketches = materialize(sketched.select("id", "sketch.*"), "sketches")
    digest_groups = sketches.dropna(subset=["id", "digest"]).groupBy(
        "digest", "n_shingles", "signature"
    )
    representatives = materialize(
        digest_groups.agg(F.min("id").alias("id")), "representatives"
    )
    assignments = sketches.join(
        representatives.selectExpr("digest", "id AS original"), "digest", "left"
    )
    labels = _find_components(
        texts,
        representatives,
        _shared_key_links(assignments, sketches),
        scheme,
        block_members,
    )
    representative_id = when(col("id").isNotNull(), coalesce("original", "id"))
    return _with_component(
        assignments.withColumn("original", representative_id), labels, "original"
    ).select(
        col("id").alias(key),
        "n_shingles",
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all columns of the documents kept by ``duplicate_groups``, deduplicated by non-null key and text."""
    id_column = unique_column_name(docs, "_id")
    groups = duplicate_groups(docs, scheme, key, text).groupBy(
        col(key).alias(id_column)
    )
    key_stats = groups.agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    duplicate_keys = key_stats.filter(
        f"{id_column} IS NOT NULL AND (NOT kept OR rows > 1)"
    )
    duplicate_keys, (repeated_key_count,) = materialize_with_metrics(
        duplicate_keys, "duplicates", "count_if(kept)"
    )
    join_condition = col(key) == col(id_column)
    unique_docs = docs.join(
        duplicate_keys.select(id_column), join_condition, "left_anti"
    )
    if not repeated_key_count:
        return unique_docs
    repeated_docs = docs.join(
        duplicate_keys.filter("kept").select(id_column), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key, text]))
