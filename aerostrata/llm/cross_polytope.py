"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is randomly rotated and hashed to the nearest cross-polytope vertex, i.e. the index and sign of its
largest-magnitude coordinate. Three rounds of sign flips and fast Hadamard transforms approximate the rotation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from aerostrata.llm.arrays import batch_slices

HASH_SCHEMA = "struct<cells: array<bigint>, sketch: binary>"

# Number of rotated coordinates per polytope, regardless of the input dimension.
AXES = 64
SKETCH_BITS = 128

_ROTATION_ROUNDS = 3
_MAX_POLYTOPES = 8
_VALUES_PER_BATCH = 2**18
_TRIAL_PAIRS = 4000

# Tolerance on the sketch Hamming distance, in standard deviations above the mean for a pair at the threshold.
_SKETCH_SLACK = 5


def hadamard(values: np.ndarray) -> None:
    """Apply the Walsh-Hadamard transform, unscaled and in place, along the first axis of a contiguous array."""
    half = 1
    while half < len(values):
        pairs = values.reshape(len(values) // (2 * half), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        half *= 2


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled exactly by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def batch_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices of ``vectors`` in batches of bounded size, grouped by vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        yield from (
            indices[batch]
            for batch in batch_slices(
                np.full(len(indices), max(length, 16 * AXES)), _VALUES_PER_BATCH
            )
        )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity of ``left`` and ``right``."""
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


@dataclass(frozen=True)
class CrossPolytope:
    """A family of hash ``tables`` for finding pairs with a cosine similarity of at least ``threshold``.

    A table cell combines one vertex from each of its ``polytopes``. A vector is indexed in its nearest cell,
    and its ``probes`` nearest cells are searched for candidates. Its sketch, the sign bits of additional rotated
    coordinates, filters out most false positives before any vectors are shuffled.
    """

    threshold: float
    polytopes: int = 2
    probes: int = 4
    tables: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        sizes_valid = (
            1 <= self.polytopes <= _MAX_POLYTOPES
            and 1 <= self.probes <= AXES
            and self.tables >= 1
        )
        if not (sizes_valid and 0 < self.threshold <= 1):
            raise ValueError(f"impossible settings: {self}")

    @classmethod
    def tuned(
        cls,
        threshold: float,
        num_vectors: int,
        recall: float,
        per_cell: int = 32,
        seed: int = 0,
    ) -> CrossPolytope:
        """Tune a family for ``num_vectors``, targeting ``per_cell`` vectors per cell and ``recall`` at the threshold.

        The per-table collision probability at the threshold is data-independent, so it is estimated from random pairs.
        """
        if not 0 < recall < 1:
            raise ValueError("the recall must lie between 0 and 1")
        polytopes = max(
            2, math.ceil(math.log(max(num_vectors, 1) / per_cell, 2 * AXES))
        )
        single_table = cls(
            threshold, polytopes, probes=2 * polytopes, tables=1, seed=seed
        )
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, polytopes * AXES), np.float32
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        collisions = np.count_nonzero(
            single_table.cells(left)[:, 0] == single_table.cells(right)[:, 0, :1]
        )
        return replace(
            single_table,
            tables=math.ceil(
                math.log(1 - recall)
                / math.log(1 - (collisions + 1) / (_TRIAL_PAIRS + 2))
            ),
        )

    @property
    def sketch_reach(self) -> int:
        """The maximum Hamming distance between a pair's sketches. Each bit differs with probability angle / pi."""
        flip_prob = math.acos(self.threshold) / math.pi
        return math.ceil(
            SKETCH_BITS * flip_prob
            + _SKETCH_SLACK * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
            + 1
        )

    def rotated(self, matrix: np.ndarray, count: int) -> np.ndarray:
        """Return ``count`` rotated coordinates per row, using as many pseudo-random rotations as needed."""
        padded_dim = max(AXES, 1 << (matrix.shape[1] - 1).bit_length())
        num_rotations = -(-count // padded_dim)
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (_ROTATION_ROUNDS, padded_dim, num_rotations, 1)
        )
        values = np.zeros((padded_dim, num_rotations, len(matrix)), np.float32)
        values[: matrix.shape[1]] = matrix.T[:, None, :]
        for flips in (signs / math.sqrt(padded_dim)).astype(np.float32):
            values *= flips
            hadamard(values)
        return values.T.reshape(len(matrix), -1)[:, :count]

    def cells(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each row and table, nearest first.

        The cost of a coordinate is the squared gap between its magnitude and the largest one. A beam search
        adds one polytope at a time, keeping the lowest-cost combinations.
        """
        blocks = coordinates.reshape(-1, self.polytopes, AXES)
        axes = np.argsort(-np.abs(blocks))[..., : self.probes]
        largest = np.take_along_axis(blocks, axes, axis=-1)
        vertices = 2 * axes + (largest < 0)
        penalties = (np.abs(largest[..., :1]) - np.abs(largest)) ** 2
        cells, costs = vertices[:, 0], penalties[:, 0]
        for polytope in range(1, self.polytopes):
            cells = (
                cells[:, :, None] * 2 * AXES + vertices[:, polytope, None, :]
            ).reshape(len(blocks), -1)
            costs = (costs[:, :, None] + penalties[:, polytope, None, :]).reshape(
                len(blocks), -1
            )
            cheapest = np.argsort(costs, kind="stable")[:, : self.probes]
            cells, costs = (
                np.take_along_axis(values, cheapest, axis=1)
                for values in (cells, costs)
            )
        return cells.reshape(len(coordinates), self.tables, self.probes)

    def hashed(self, vectors: pa.Array) -> pa.Array:
        """Hash each vector to a ``HASH_SCHEMA`` struct, with ``cells`` ordered by table."""
        cells = np.empty((len(vectors), self.tables, self.probes), np.int64)
        sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
        for indices in batch_by_length(vectors):
            coordinates = self.rotated(
                as_matrix(vectors.take(indices)),
                SKETCH_BITS + self.tables * self.polytopes * AXES,
            )
            sketches[indices] = np.packbits(coordinates[:, :SKETCH_BITS] > 0, axis=1)
            cells[indices] = self.cells(coordinates[:, SKETCH_BITS:])
        cell_lists = pa.FixedSizeListArray.from_arrays(
            cells.ravel(), self.tables * self.probes
        ).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [cell_lists, pa.array(map(bytes, sketches), pa.binary())],
            ["cells", "sketch"],
        )
