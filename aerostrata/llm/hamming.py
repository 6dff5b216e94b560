"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments of about log2(rows) bits, and each code is indexed once per segment. Step
``t`` of a search probes segment ``t mod m`` at radius ``t div m``. A code missed by steps 0 to ``t`` differs
from the query in more than ``t`` bits, since each segment differs by more than the radius searched so far. A query
is therefore complete once its kth verified distance is at most ``t``, ties included.

A segment's prefix identifies a cell of the index, which is loaded by one task. Each round increases the radius,
routes pending queries to the cells within that radius, and removes completed queries. Queries are streamed against
each cell, so codes are never replicated as the number of queries grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    dense_rank,
    explode,
    expr,
    from_json,
    get,
    lit,
    nanvl,
    posexplode,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from aerostrata.frames import empty_frame, union_all
from aerostrata.llm.arrays import sizes_to_offsets, members, batch_slices
from aerostrata.llm.tables import (
    materialize,
    materialize_with_metrics,
    partition_count_for_groups,
)
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.joins import lookup_join

# Approximate per-task memory budget for codes, including their ids and index entries.
CELL_BYTES = 64 * 2**20
RADII_PER_ROUND = 2

_CANDIDATES_AT_ONCE = 2**19
_MIN_SEGMENT_BITS = 4
_RESULTS_SCHEMA = "query_id bigint, rank int, neighbour_id bigint, distance int"

# Results are packed with the distance in the high bits and the row in the low bits, so they sort in rank order.
_ROW_BITS = 32
_NO_ROW = 2**_ROW_BITS - 1

Batches = Iterator[pa.RecordBatch]


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if the component is positive, padded to whole bytes.

    Null and NaN components encode as 0. A null or empty vector gives null.
    """

    def hex_digit(digit: Column) -> Column:
        components = (nanvl(get(vector, 4 * digit + bit), lit(0.0)) for bit in range(4))
        return F.hex(
            sum(
                when(value > 0, 8 >> bit).otherwise(0)
                for bit, value in enumerate(components)
            )
        )

    digits = sequence(lit(0), (2 * ceil(size(vector) / 8) - 1).cast("int"))
    return when(size(vector) > 0, unhex(array_join(transform(digits, hex_digit), "")))


@dataclass(frozen=True)
class SegmentLayout:
    """Segment boundaries (``cuts``) for codes of ``length`` bytes, and the prefix length that identifies a cell."""

    length: int
    cuts: tuple[int, ...]
    prefix_bits: int

    @classmethod
    def of(cls, length: int, count: int, codes_per_cell: int) -> SegmentLayout:
        """Build the layout for ``count`` codes, with at most ``codes_per_cell`` per cell if evenly distributed."""
        bits = 8 * length
        segments = -(-bits // max(count.bit_length(), _MIN_SEGMENT_BITS))
        boundaries = tuple(bits * n // segments for n in range(segments + 1))
        return cls(
            length,
            boundaries,
            min(((count - 1) // codes_per_cell).bit_length(), bits // segments),
        )

    @property
    def segments(self) -> int:
        return len(self.cuts) - 1

    def with_cells(self, df: DataFrame) -> DataFrame:
        """Explode each row by ``segment`` and add the ``cell`` that its ``code`` maps to in that segment."""
        starts = ", ".join(map(str, self.cuts[:-1]))
        five_bytes = "bigint(conv(rpad(hex(substring(code, int(start div 8) + 1, 5)), 10, '0'), 16, 10))"
        prefix = f"shiftright({five_bytes}, 40 - start % 8 - {self.prefix_bits}) % {2**self.prefix_bits}"
        by_segment = df.selectExpr(
            "*", f"posexplode(array({starts})) AS (segment, start)"
        )
        return by_segment.withColumn(
            "cell", expr(f"segment * {2**self.prefix_bits}L + {prefix}")
        ).drop("start")


def _merge(top_k: np.ndarray, query_idx: np.ndarray, results: np.ndarray) -> None:
    """Merge ``results`` into ``top_k`` in place, keeping the k smallest distinct values per query."""
    updated_queries = np.unique(query_idx)
    k = top_k.shape[1]
    query_idx = np.append(query_idx, np.repeat(updated_queries, k))
    results = np.append(results, top_k[updated_queries])
    order = np.lexsort((results, query_idx))
    query_idx = query_idx[order]
    results = results[order]
    is_new = (np.diff(query_idx, prepend=-1) != 0) | (np.diff(results, prepend=0) != 0)
    query_idx = query_idx[is_new]
    results = results[is_new]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k[query_idx[rank < k], rank[rank < k]] = results[rank < k]


class Cell:
    """Codes that share a segment prefix, indexed by a hash table on the segment's remaining bits."""

    def __init__(self, layout: SegmentLayout, cell_id: int, rows: pa.RecordBatch):
        self.layout = layout
        self.segment = cell_id >> layout.prefix_bits
        self.start = layout.cuts[self.segment] + layout.prefix_bits
        self.width = layout.cuts[self.segment + 1] - self.start
        self.ids, (self.codes, buckets) = rows["id"].to_numpy(), self._decoded(
            rows["code"]
        )
        self.rows = np.argsort(buckets, kind="stable").astype(np.int32)
        self.bounds = sizes_to_offsets(
            np.bincount(buckets, minlength=2**self.width)
        ).astype(np.int32)
        self.flipped_bits = np.bitwise_count(np.arange(2**self.width, dtype=np.int32))

    def _decoded(self, codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode codes into rows of 64-bit words and compute each code's bucket."""
        length = self.layout.length
        packed = pa.concat_arrays([codes]).cast(pa.binary(length))
        matrix = np.frombuffer(
            packed.buffers()[1], np.uint8, len(codes) * length
        ).reshape(-1, length)
        buckets = np.zeros(len(matrix), np.int32)
        for byte, bit in (
            divmod(position, 8)
            for position in range(self.start, self.start + self.width)
        ):
            buckets = 2 * buckets + (matrix[:, byte] >> 7 - bit & 1)
        return np.pad(matrix, ((0, 0), (0, -length % 8))).view("<u8"), buckets

    def search(self, queries: pa.RecordBatch, radii: range, k: int) -> pa.RecordBatch:
        """Return each query's ``k`` nearest codes among those whose Hamming distance in this segment is in ``radii``.

        A query's ``spent`` is its distance from this cell's prefix, which counts towards the radius. Its ``bound``
        is the maximum distance of a result.
        """
        (codes, buckets), prefix_distance = (
            self._decoded(queries["code"]),
            queries["spent"].to_numpy(),
        )
        # Start with k distinct sentinels just past the bound, which real results replace.
        sentinel = (
            queries["bound"].to_numpy().astype(np.int64)[:, None] << _ROW_BITS | _NO_ROW
        )
        top_k = sentinel + np.arange(k)
        for radius in radii:
            is_pending = (
                np.minimum(top_k[:, -1], sentinel[:, 0]) >> _ROW_BITS
                >= radius * self.layout.segments + self.segment
            )
            for suffix_radius in range(
                max(radius - self.layout.prefix_bits, 0), min(radius, self.width) + 1
            ):
                masks = np.flatnonzero(self.flipped_bits == suffix_radius)
                pending_idx = np.flatnonzero(
                    is_pending & (prefix_distance == radius - suffix_radius)
                )
                for chunk in batch_slices(
                    np.full(len(pending_idx), len(masks)), _CANDIDATES_AT_ONCE
                ):
                    self._probe(
                        buckets[pending_idx[chunk], None] ^ masks,
                        codes,
                        pending_idx[chunk],
                        top_k,
                    )
        query_idx, rank = np.nonzero(top_k < sentinel)
        results = top_k[query_idx, rank]
        columns = [
            queries["id"].take(query_idx),
            (results >> _ROW_BITS).astype(np.int32),
            self.ids[results & _NO_ROW],
        ]
        return pa.record_batch(columns, ["id", "distance", "neighbour_id"])

    def _probe(
        self,
        buckets: np.ndarray,
        queries: np.ndarray,
        pending_idx: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        """Verify the codes in each pending query's row of ``buckets`` and merge better results into ``top_k``."""
        starts = self.bounds[buckets.ravel()]
        sizes = self.bounds[buckets.ravel() + 1] - starts
        for chunk in batch_slices(sizes, _CANDIDATES_AT_ONCE // self.codes.shape[1]):
            probe_idx, position = members(sizes[chunk])
            query_idx = pending_idx[(probe_idx + chunk.start) // buckets.shape[1]]
            row_idx = self.rows[starts[chunk][probe_idx] + position]
            distances = np.bitwise_count(self.codes[row_idx] ^ queries[query_idx]).sum(
                axis=1, dtype=np.int64
            )
            results = distances << _ROW_BITS | row_idx
            is_better = results < top_k[query_idx, -1]
            _merge(top_k, query_idx[is_better], results[is_better])


def _iter_cell_slices(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each contiguous batch slice with the same ``(cell, piece, asks)`` key."""
    for batch in batches:
        keys = np.stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("cell", "piece", "asks")
            ],
            axis=1,
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1), len(batch)]
        ):
            yield tuple(keys[start].tolist()), batch[start:stop]


def _search_cells(
    layout: SegmentLayout, radii: range, k: int, batches: Batches
) -> Batches:
    """Search the cells in a partition. Each cell's codes must be sorted by id and precede its queries."""
    for (cell_id, _, is_query), slices in groupby(
        _iter_cell_slices(batches), lambda item: item[0]
    ):
        if not is_query:
            cell = Cell(
                layout, cell_id, pa.concat_batches([rows for _, rows in slices])
            )
        else:
            yield from (cell.search(rows, radii, k) for _, rows in slices)


class MultiIndex:
    """A materialized index of ``count`` codes of the same ``length``. Skewed cells are split across tasks."""

    def __init__(self, codes: DataFrame, length: int, count: int, cell_bytes: int):
        codes_per_cell = max(cell_bytes // (32 + 4 * length), 1)
        self.layout = SegmentLayout.of(length, count, codes_per_cell)
        entries = self.layout.with_cells(codes)
        piece_counts = entries.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {codes_per_cell})) AS pieces")
        )
        self.cells, (self.cell_count, self.pieces) = materialize_with_metrics(
            piece_counts, "cells", "count(*)", "sum(pieces)"
        )
        with_piece_counts = lookup_join(
            entries, self.cells, ["cell"], ["id"], count=self.cell_count
        )
        self.entries = materialize(
            with_piece_counts.selectExpr(
                "cell", "pmod(hash(id), pieces) AS piece", "id", "code"
            ),
            "index",
        )

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's ``id`` and its ``k`` nearest neighbours as the sorted array ``best``."""
        bits, completed = 8 * self.layout.length, []
        empty_results = "CAST(array() AS array<struct<distance: int, neighbour_id: bigint>>) AS best"
        pending = queries.selectExpr("id", "code", empty_results, f"{bits} AS bound")
        radii = range(RADII_PER_ROUND)
        while True:
            searched_distance = radii.stop * self.layout.segments - 1
            merged = self._with_results(pending, self._probed(pending, radii, k), k)
            state, (pending_count,) = materialize_with_metrics(
                merged, "neighbours", f"count_if(bound > {searched_distance})"
            )
            completed.append(
                state.filter(f"bound <= {searched_distance}").select("id", "best")
            )
            if not pending_count:
                return union_all(completed)
            pending = state.filter(f"bound > {searched_distance}")
            radii = range(radii.stop, radii.stop + RADII_PER_ROUND)

    def _probed(self, pending: DataFrame, radii: range, k: int) -> DataFrame:
        layout = self.layout
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**layout.prefix_bits)) < radii.stop
        ).tolist()
        mask = explode(from_json(lit(str(masks)), "array<bigint>"))
        with_masks = layout.with_cells(pending.drop("best")).withColumn("mask", mask)
        within_bound = with_masks.filter(
            f"greatest(bit_count(mask), {radii.start}) * {layout.segments} + segment <= bound"
        )
        probes = within_bound.selectExpr(
            "cell ^ mask AS cell", "id", "code", "bound", "bit_count(mask) AS spent"
        )
        replicated_probes = lookup_join(
            probes, self.cells, ["cell"], ["id"], count=self.cell_count
        ).selectExpr(
            "* EXCEPT (pieces)",
            "explode(sequence(0, pieces - 1)) AS piece",
            "true AS asks",
        )
        combined = replicated_probes.unionByName(
            self.entries.withColumn("asks", lit(False)), allowMissingColumns=True
        )
        partitioned = combined.repartition(
            partition_count_for_groups(pending.sparkSession, self.pieces),
            "cell",
            "piece",
        )
        return partitioned.sortWithinPartitions(
            "cell", "piece", "asks", "id"
        ).mapInArrow(
            partial(_search_cells, layout, radii, k),
            "id bigint, distance int, neighbour_id bigint",
        )

    def _with_results(
        self, pending: DataFrame, candidates: DataFrame, k: int
    ) -> DataFrame:
        rank = dense_rank().over(
            Window.partitionBy("id").orderBy("distance", "neighbour_id")
        )
        top_k_by_query = (
            candidates.withColumn("place", rank).filter(f"place <= {k}").groupBy("id")
        )
        joined = pending.join(
            top_k_by_query.agg(
                expr("collect_set(struct(distance, neighbour_id)) AS more")
            ),
            "id",
            "left",
        )
        top_k_expr = f"slice(sort_array(array_union(best, coalesce(more, best))), 1, {k}) AS best"
        bound_expr = (
            f"coalesce(get(best, {k - 1}).distance, {8 * self.layout.length}) AS bound"
        )
        return joined.selectExpr("id", "code", top_k_expr).selectExpr("*", bound_expr)


def _valid_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    renamed = df.select(col(key).cast("bigint").alias("id"), col(code).alias("code"))
    return (
        renamed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("min(nullif(code, X'')) AS code"))
        .dropna()
    )


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return each query's ``k`` nearest ``codes`` as ``query_id``, 1-based ``rank``, ``neighbour_id``, ``distance``.

    Both tables need an integer ``key`` and a binary ``code``; other columns are ignored. Results are ranked by
    Hamming distance, with ties broken by the smaller key. A query that is also in ``codes`` matches itself.
    Only codes of the same length as the query are compared, and if there are fewer than ``k``, all are returned.
    Rows with a null key, or a null or empty code, are dropped. Rows are deduplicated by key, keeping the
    smallest code. If either input is empty, so is the result. ``cell_bytes`` limits memory per task and never
    changes the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical codes, only the k smallest ids can ever be returned.
    eligible = materialize(
        keep_first(_valid_codes(codes, key, code), ["code"], ["id"], k), "codes"
    )
    results = [empty_frame(codes.sparkSession, _RESULTS_SCHEMA)]
    for length, count in eligible.groupBy(F.length("code")).count().collect():
        length_matches = F.length("code") == length
        index = MultiIndex(eligible.filter(length_matches), length, count, cell_bytes)
        ranked = index.nearest(
            _valid_codes(queries, key, code).filter(length_matches), k
        ).select("id", posexplode("best"))
        results.append(
            ranked.selectExpr(
                "id AS query_id", "pos + 1 AS rank", "col.neighbour_id", "col.distance"
            )
        )
    return union_all(results)
