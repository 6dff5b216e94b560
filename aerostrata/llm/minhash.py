"""Shingle sets, MinHash signatures, and the approximate and exact Jaccard checks for near-duplicate texts."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise
from math import floor, sqrt

import numpy as np
import pyarrow as pa

from aerostrata.llm.arrays import sizes_to_offsets, members, mix64
from aerostrata.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    WordSpans,
    as_bytes,
    combine_hashes,
)

SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, signature: binary>"

# Standard deviations by which signature agreement may fall below expected. Misses about one true pair in a million.
_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Each text becomes a set of shingles of ``shingle_words`` words, stored as 64-bit hashes; a shorter text
    is a single shingle. Words are split on ASCII whitespace, with A-Z lowercased. Two texts are near
    duplicates if their Jaccard similarity, as a percentage, is at least ``percent``.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. By default
    that is three in a million at 0.8, and two in a billion at 0.85. Increase both ``bands`` and ``band_rows``
    if the corpus is so large that unrelated texts often share a band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def hashes(self) -> int:
        """The number of hash functions, which is also the signature length in bytes."""
        return self.bands * self.band_rows

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle sets of all texts as one flat array, along with their offsets."""
        words = WordSpans(as_bytes(texts), WHITESPACE_SPLIT_TABLE)
        padding = self.shingle_words - 1
        # Zero-pad each text so that shingles never cross into the next text and short texts still fill one.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        window_count = len(padded) - padding
        shingles = combine_hashes(
            *(
                padded[shift : shift + window_count]
                for shift in range(self.shingle_words)
            )
        )
        sizes = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        text_indices, positions = members(sizes)
        shingles = shingles[
            (words.bounds[:-1] + padding * np.arange(len(sizes)))[text_indices]
            + positions
        ]
        for start, stop in pairwise(sizes_to_offsets(sizes).tolist()):
            shingles[start:stop].sort()
        is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_first], sizes_to_offsets(
            np.bincount(text_indices[is_first], minlength=len(sizes))
        )

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each multiply-add hash. One byte per minimum is enough to compare them."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.hashes), dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        hashed = np.empty_like(keys)
        minima = np.empty((self.hashes, len(non_empty)), np.uint32)
        for multiplier, increment, minima_row in zip(
            multipliers | 1, increments, minima, strict=True
        ):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, starts, out=minima_row)
        signatures = np.zeros((len(offsets) - 1, self.hashes), np.uint8)
        signatures[non_empty] = mix64(minima.astype(np.uint64)).astype(np.uint8).T
        return signatures

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as sorted hashes packed into bytes."""
        shingles, offsets = self._sets(texts)
        return pa.array(
            [shingles[start:stop].tobytes() for start, stop in pairwise(offsets)],
            pa.binary(),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. Identical sets share a digest; an empty set's is null."""
        shingles, offsets = self._sets(texts)
        sets = (shingles[start:stop] for start, stop in pairwise(offsets))
        digests = pa.array(
            [
                blake2b(hashes, digest_size=16).digest() if len(hashes) else None
                for hashes in sets
            ],
            pa.binary(),
        )
        signatures = pa.array(
            [row.tobytes() for row in self._signatures(shingles, offsets)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, signatures],
            ["n_shingles", "digest", "signature"],
        )

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert binary signatures to a byte matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.hashes
        )

    def plausible(self, matches: np.ndarray) -> np.ndarray:
        """Check whether each signature pair agrees in enough positions. ``matches`` has one boolean row per pair."""
        threshold = self.percent / 100
        min_matches = floor(
            self.hashes * threshold
            - _TOLERANCE * sqrt(self.hashes * threshold * (1 - threshold))
        )
        return np.count_nonzero(matches, axis=1) >= min_matches

    def first_shared_band(self, matches: np.ndarray) -> np.ndarray:
        """Return the index of each pair's first matching band. Only valid for pairs that share a band."""
        return (
            matches.reshape(-1, self.bands, self.band_rows).all(axis=2).argmax(axis=1)
        )

    def confirmed(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check which ``candidates`` meet the exact Jaccard threshold against the sorted, non-empty set ``query``."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            query.take(np.searchsorted(query, flattened), mode="clip") == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(query) + sizes - intersection_sizes
        )
