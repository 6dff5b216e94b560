"""Measure the recall of the embedding LSH search on the actual data.

A bounded sample of vectors is compared with all other vectors by brute force, block by block. Every link reported by
LSH has been verified, so recall is the sample's reported link count divided by its exact link count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from aerostrata.frames import literal_frame
from aerostrata.llm.cross_polytope import as_matrix, batch_by_length
from aerostrata.llm.embedding_duplicates import COSINE_THRESHOLD, Batches, valid_vectors
from aerostrata.llm.tables import materialize
from aerostrata.llm.texts import limit_arrow_batch_size
from aerostrata.operators.dedup import keep_first

SAMPLE_VECTORS = 2_000


class Recall(NamedTuple):
    """Link counts for the sampled vectors: ``found`` by LSH and ``exact`` from a brute-force search."""

    found: int
    exact: int

    @property
    def share(self) -> float | None:
        """The recall, or None if the sample has no true links."""
        return self.found / self.exact if self.exact else None


class _VectorBlock(NamedTuple):
    ids: np.ndarray
    scopes: np.ndarray
    directions: np.ndarray


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[_VectorBlock]:
    ids = batch["id"].to_numpy()
    scopes = batch["scope"].to_numpy()
    for rows in batch_by_length(batch["vector"]):
        matrix = as_matrix(batch["vector"].take(rows))
        yield _VectorBlock(
            ids[rows],
            scopes[rows],
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        )


def _count_links_between(
    left: _VectorBlock, right: _VectorBlock, threshold: float
) -> int:
    if left.directions.shape[1] != right.directions.shape[1]:
        return 0
    is_comparable = (left.scopes[:, None] == right.scopes) & (
        left.ids[:, None] != right.ids
    )
    return np.count_nonzero(
        is_comparable & (left.directions @ right.directions.T >= threshold)
    )


def _count_exact_links(
    sample: list[_VectorBlock], threshold: float, batches: Batches
) -> Batches:
    for batch in batches:
        link_count = sum(
            _count_links_between(sample_block, block, threshold)
            for block in _iter_blocks(batch)
            for sample_block in sample
        )
        yield pa.record_batch({"links": [link_count]})


def measure_recall(
    df: DataFrame,
    groups: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    sample_vectors: int = SAMPLE_VECTORS,
) -> Recall:
    """Measure the recall of ``groups``, the output of ``embedding_groups`` for ``df`` with the same settings.

    At most ``sample_vectors`` vectors are sampled by hash and sent to the tasks. Invalid vectors, null labels and
    duplicate keys are handled as in ``embedding_groups``, and other columns are ignored. An empty table has no links.
    """
    limit_arrow_batch_size(df.sparkSession)
    deduplicated = keep_first(
        valid_vectors(df, key, vector, within), ["id"], ["digest"]
    )
    vectors = materialize(
        deduplicated.select("id", xxhash64("scope").alias("scope"), "vector"), "vectors"
    )
    sample_table = vectors.orderBy(xxhash64("id")).limit(sample_vectors).toArrow()
    sample = [
        block for batch in sample_table.to_batches() for block in _iter_blocks(batch)
    ]
    exact_counts = vectors.mapInArrow(
        partial(_count_exact_links, sample, threshold), "links bigint"
    )
    sample_ids = literal_frame(
        df.sparkSession, zip(sample_table["id"].to_pylist()), "id bigint"
    )
    reported_counts = (
        groups.select(key, "n_links")
        .toDF("id", "links")
        .join(broadcast(sample_ids), "id", "left_semi")
        .distinct()
    )
    return Recall(
        *(
            counts.selectExpr("zeroifnull(sum(links))").first()[0]
            for counts in (reported_counts, exact_counts)
        )
    )
