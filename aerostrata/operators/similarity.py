"""Approximate nearest neighbour search over vectors, with measured accuracy.

Each pass sorts the vectors along a space-filling curve and compares each one with a fixed-size window
of neighbours. Range partitioning keeps tasks balanced even with many duplicate vectors, and the work
scales linearly. Passes with randomised curves and progressively wider windows are added until the matches
meet the quality target, as measured by an audit: an exact search for a small sample of the vectors.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from aerostrata.frames import checkpoint, union_all
from aerostrata.operators.dedup import keep_first

log = logging.getLogger(__name__)

AUDIT_SAMPLE_SIZE = 500
BLOCK_SIZE = 1024
MAX_PASSES = 32

_KEY = ["owner", "item"]
_CODE_BITS = 48
_PASSES_PER_WIDTH = 4
_MAX_SCORES_PER_BATCH = 2**22


class MatchQualityError(RuntimeError):
    """Raised when matches miss the quality target even with the widest search window."""


def _to_vector_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["vector"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. Only the last table may be smaller."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        aligned_length = len(table) - len(table) % size
        yield from (
            table.slice(start, size) for start in range(0, aligned_length, size)
        )
        remainder = (
            table.slice(aligned_length).to_batches()
            if aligned_length < len(table)
            else []
        )
    if remainder:
        yield pa.Table.from_batches(remainder)


def _find_nearest_candidates(
    points: pa.Table, candidates: pa.Table
) -> list[pa.RecordBatch]:
    """Return each point's nearest candidate with a different owner, if there is one."""
    point_vecs = _to_vector_matrix(points)
    candidate_vecs = _to_vector_matrix(candidates)
    owners = pa.chunked_array(
        [*points["owner"].chunks, *candidates["owner"].chunks]
    ).combine_chunks()
    point_owners, candidate_owners = np.split(
        owners.dictionary_encode().indices.to_numpy(), [len(points)]
    )
    # Use a nearby origin so the expanded squared distance stays numerically stable for close vectors.
    offsets = candidate_vecs - point_vecs[0]
    scores = (point_vecs[0] - point_vecs) @ offsets.T
    scores += (offsets**2).sum(axis=1) / 2
    scores[point_owners[:, None] == candidate_owners] = np.inf
    best_idx = scores.argmin(axis=1)
    matches = {f"match_{name}": candidates[name].take(best_idx) for name in _KEY}
    result = (
        {name: points[name] for name in _KEY}
        | matches
        | {"distance": np.linalg.norm(point_vecs - candidate_vecs[best_idx], axis=1)}
    )
    return (
        pa.table(result).filter(point_owners != candidate_owners[best_idx]).to_batches()
    )


def _with_curve_code(
    batches: Iterator[pa.RecordBatch], sample: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add a space-filling curve ``code`` by repeatedly bisecting the principal axis with the most remaining spread.

    A non-zero seed rotates the axes and shifts the split points, so vectors separated in one pass can match in another.
    """
    rng = np.random.default_rng(seed)
    centred = sample - sample.mean(axis=0)
    svd_sample = rng.permutation(centred)[: sample.shape[1]] if seed else centred
    axes = np.linalg.svd(svd_sample, full_matrices=False).Vh
    stddevs = (centred @ axes.T).std(axis=0) + 1e-12
    shifts = rng.normal(0, 0.5, len(axes)) if seed else 0
    splits = sorted(
        (-stddev / 2**depth, axis, depth)
        for axis, stddev in enumerate(stddevs)
        for depth in range(1, 31)
    )
    for batch in batches:
        z_scores = (
            _to_vector_matrix(pa.Table.from_batches([batch])) - sample.mean(axis=0)
        ) @ axes.T / stddevs + shifts
        quantiles = np.minimum((1 + np.tanh(z_scores * 0.85)) / 2, 1 - 1e-12)
        code = np.zeros(len(batch), np.int64)
        for _, axis, depth in splits[:_CODE_BITS]:
            code = code * 2 + (quantiles[:, axis] * 2**depth).astype(np.int64) % 2
        yield batch.append_column("code", pa.array(code))


def _match_along_curve(
    batches: Iterator[pa.RecordBatch], anchors: pa.Table, size: int
) -> Iterator[pa.RecordBatch]:
    """Match each block against itself, the nearer half of each adjacent block, and the ``anchors``."""
    blocks = _rebatch(batches, size)
    previous_tail, block = [], next(blocks, None)
    while block is not None:
        next_block = next(blocks, None)
        next_head = [next_block[: size // 2]] if next_block is not None else []
        candidates = pa.concat_tables(
            [*previous_tail, block, *next_head, anchors.cast(block.schema)]
        ).combine_chunks()
        chunk_size = max(_MAX_SCORES_PER_BATCH // len(candidates), 1)
        for start in range(0, len(block), chunk_size):
            yield from _find_nearest_candidates(
                block.slice(start, chunk_size), candidates
            )
        previous_tail = [block[size // 2 :]]
        block = next_block


def _match_sample(
    batches: Iterator[pa.RecordBatch], sample: pa.Table
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch(batches, 4 * BLOCK_SIZE):
        yield from _find_nearest_candidates(sample.cast(block.schema), block)


def approx_nearest_neighbours(
    points: DataFrame,
    slack: float = 1.25,
    confidence: float = 0.96,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``match_owner``, ``match_item`` and ``distance`` of a nearby ``vector`` per ``owner`` and ``item``.

    Every point is matched to a different owner, provided one exists. For at least a ``confidence`` fraction
    of the audit sample, the distance is at most ``slack`` times the exact nearest distance. Raises
    :class:`MatchQualityError` if this is not met after ``MAX_PASSES``, when blocks are 128 times ``block_size``.
    """
    points = checkpoint(points.select(*_KEY, "vector"))
    template = points.selectExpr(
        *_KEY, "owner AS match_owner", "item AS match_item", "double(null) AS distance"
    )
    # One point each from the min and max owner guarantees every point a candidate with a different owner.
    anchors = points.selectExpr(
        "inline(array(min(struct(*)), max(struct(*))))"
    ).toArrow()
    if anchors["owner"][0] == anchors["owner"][1]:
        return template.filter("false")
    sample = points.orderBy(xxhash64(*_KEY)).limit(AUDIT_SAMPLE_SIZE).toArrow()
    exact_matches = points.mapInArrow(
        partial(_match_sample, sample=sample), template.schema
    ).groupBy(*_KEY)
    thresholds = broadcast(
        checkpoint(exact_matches.agg((F.min("distance") * slack).alias("allowed")))
    )
    encoded_schema = points.withColumn("code", lit(None).cast("bigint")).schema
    passes = []
    for seed in range(MAX_PASSES):
        encoded = points.mapInArrow(
            partial(_with_curve_code, sample=_to_vector_matrix(sample), seed=seed),
            encoded_schema,
        )
        sorted_points = encoded.orderBy(
            "code", xxhash64("vector"), xxhash64(*_KEY)
        ).drop("code")
        size = block_size * 2 ** (seed // _PASSES_PER_WIDTH)
        matches = sorted_points.mapInArrow(
            partial(_match_along_curve, anchors=anchors, size=size), template.schema
        )
        passes.append(checkpoint(matches))
        hit_count = (
            union_all(passes)
            .join(thresholds, _KEY)
            .filter("distance <= allowed")
            .select(*_KEY)
            .distinct()
            .count()
        )
        log.info(
            "after pass %d, %d of %d audited matches are close enough",
            len(passes),
            hit_count,
            len(sample),
        )
        if hit_count >= confidence * len(sample):
            break
    else:
        raise MatchQualityError(
            f"only {hit_count} of {len(sample)} audited matches are close enough"
        )
    return (
        keep_first(union_all(passes), _KEY, ["distance", "match_owner", "match_item"])
        if seed
        else passes[0]
    )
