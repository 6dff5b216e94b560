"""NumPy helpers for the work that tasks do on a batch of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, with the constants of the SplitMix64 generator."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive ranges of the given ``sizes`` starts, followed by where the last ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=bounds[1:])
    return bounds


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive ranges of the given ``sizes``: its range, and its place in it."""
    bounds = sizes_to_offsets(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(bounds[-1]) - bounds[owner]


def batch_slices(sizes: np.ndarray | list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to ``limit`` at most; a larger element is a slice of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
