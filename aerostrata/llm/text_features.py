"""Feature extraction for the quality classifier: character, vocabulary and repetition statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from aerostrata.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    WordSpans,
    as_bytes,
    combine_hashes,
)

VOCABULARY_BUCKETS = 256

_LONG_WORD_LENGTH = 16
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t",
    *string.punctuation,
)

# For each byte value, one flag per group, then flags for non-ASCII bytes and for symbols that are rare in prose.
_BYTE_GROUP_MEMBERSHIP = np.array(
    [
        [
            *(character in group for group in _BYTE_GROUPS),
            not character.isascii(),
            character in "#$%&*+<=>@\\^_`{|}~",
        ]
        for character in map(chr, range(256))
    ],
    np.float32,
)


def _relative_frequencies(
    text_ids: np.ndarray, values: np.ndarray, num_texts: int, size: int
) -> np.ndarray:
    counts = np.bincount(text_ids * size + values, minlength=num_texts * size).reshape(
        num_texts, size
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_duplicate_hashes(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(text_ids << 44 | (hashes >> np.uint64(20)).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=num_texts)


def _duplicate_line_fraction(text: bytes) -> float:
    lines = text.split(b"\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return features from 0 to 1 for each full text; the last ``VOCABULARY_BUCKETS`` are a hashed bag of words.

    Each feature is the square root of a fraction, so it does not grow with text length and rare signals stand out.
    """
    encoded_texts = as_bytes(texts)
    num_texts = len(texts)
    words = WordSpans(encoded_texts, WHITESPACE_SPLIT_TABLE)
    text_ids = np.repeat(np.arange(num_texts), words.counts)
    hashes = words.hashes()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ],
        np.float32,
    )
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    left_hashes = hashes[bigram_starts]
    right_hashes = hashes[bigram_starts + 1]
    bigram_text_ids = text_ids[bigram_starts]
    repetition_counts = [
        _count_duplicate_hashes(text_ids, hashes, num_texts),
        _count_duplicate_hashes(
            bigram_text_ids, combine_hashes(left_hashes, right_hashes), num_texts
        ),
        np.bincount(bigram_text_ids[left_hashes == right_hashes], minlength=num_texts),
    ]
    fractions = [
        byte_counts
        @ _BYTE_GROUP_MEMBERSHIP
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
        _relative_frequencies(
            text_ids,
            np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH) - 1,
            num_texts,
            _LONG_WORD_LENGTH,
        ),
        np.transpose(repetition_counts / np.maximum(words.counts, 1)),
        [[_duplicate_line_fraction(text)] for text in encoded_texts],
        _relative_frequencies(
            text_ids,
            (hashes % np.uint64(VOCABULARY_BUCKETS)).astype(np.int64),
            num_texts,
            VOCABULARY_BUCKETS,
        ),
    ]
    return np.sqrt(np.hstack(fractions), dtype=np.float32)
