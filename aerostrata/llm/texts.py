"""Utilities for processing text in chunks with NumPy, including vectorized word splitting and hashing."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, translate

from aerostrata.llm.arrays import sizes_to_offsets, members, mix64, batch_slices

BATCH_BYTES = 2**21

# Small enough for a chunk's intermediate arrays to fit in a CPU core's cache.
CHUNK_BYTES = 2**19

# Per-row memory overhead, counted so that chunks of very short texts are also bounded.
_ROW_BYTES = 256

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        b" " if is_separator(character) else character.lower()
        for character in characters
    )


# Byte translation tables for the two word-splitting modes. Both lowercase A-Z and map separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    lambda character: character.isascii() and not character.isalnum()
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``chunk_bytes`` bytes. An oversized text gets its own chunk, unsplit."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy allocate separately, so a worker would otherwise retain both peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``. This does not affect results.

    Spark's default suits narrow rows. Batches of full documents use hundreds of megabytes of off-heap executor memory.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _group_batches(
    batches: Iterator[pa.Array], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    """Group consecutive batches into chunks of about ``chunk_bytes`` bytes."""
    group, remaining_bytes = [], chunk_bytes
    for batch in batches:
        size = batch.nbytes + _ROW_BYTES * len(batch)
        if group and size > remaining_bytes:
            yield group
            group, remaining_bytes = [], chunk_bytes
        group.append(batch)
        remaining_bytes -= size
    if group:
        yield group


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF. Only this column is sent to the Python workers."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in _group_batches(batches, chunk_bytes):
            texts, offsets = (
                pa.concat_arrays(group),
                sizes_to_offsets(list(map(len, group))).tolist(),
            )
            group.clear()
            results = pa.concat_arrays(
                [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
            )
            yield from (results[start:stop] for start, stop in pairwise(offsets))
            del texts, results
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text)


class _PickleByValue:
    """Wrapper that unpickles as its value and includes the class definition, so workers don't need the package."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_method(
    spark: SparkSession, method: Callable[[pa.Array], pa.Array]
) -> Callable[[pa.Array], pa.Array]:
    """Broadcast a bound ``method`` so that each worker loads its instance once and reuses it across tasks."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(method))
    return lambda texts: broadcast.value(texts)


def combine_hashes(*word_hashes: np.ndarray) -> np.ndarray:
    """Combine word hashes into one hash per sequence. ``word_hashes[i]`` holds the i-th hash of every sequence."""
    combined = word_hashes[0]
    for hashes in word_hashes[1:]:
        combined = combined * _HASH_MULTIPLIER + hashes
    return mix64(combined)


class WordSpans:
    """Word offsets for a batch of texts.

    Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``t`` starts at word index ``bounds[t]``.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, reading the entire word in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts = self.starts[indices]
        sizes = self.ends[indices] - starts
        hashes = mix64(
            blocks[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            tail_counts = (sizes[long_words] - 1) // 8
            group_idx, block_idx = members(tail_counts)
            word_idx = long_words[group_idx]
            offsets = 8 * block_idx + 8
            tail_blocks = (
                blocks[starts[word_idx] + offsets]
                & _PREFIX_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(tail_blocks) + offsets.astype(np.uint64)),
                sizes_to_offsets(tail_counts)[:-1],
            )
        return mix64(hashes)

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        return self.data[self.starts[start] : self.ends[stop - 1]].split()
