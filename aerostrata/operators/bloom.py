"""Pre-filter a large table to the rows that may match a small one, before either is shuffled.

Spark injects a runtime Bloom filter only when there is a selective predicate, not just because a batch is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of 64-bit words in a filter, which caps its broadcast size at tens of megabytes.
MAX_WORDS = 2**19

# The false positive rate is 1 in 250 at four keys per word, and 1 in 5 at sixteen.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_BITS_PER_KEY = 5


def probable_matches(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    key_count: int,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on the ``on`` columns, plus a few false positives.

    This is a blocked Bloom filter: each key sets a few bits of one word, so the filter is a table of words, built
    by aggregation and probed with a broadcast join. ``key_count`` is an upper bound on the number of keys.
    If that many would saturate the filter, ``df`` is returned unchanged.
    """
    if df.select(*on).dtypes != keys_df.select(*on).dtypes:
        raise TypeError("equal values of different types have different hashes")
    if key_count > max_words * _MAX_KEYS_PER_WORD:
        return df
    columns_sql = ", ".join(on)
    num_words = min(key_count // _KEYS_PER_WORD + 1, max_words)
    word_index_sql = f"pmod(xxhash64({columns_sql}), {num_words})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, shiftright(hash({columns_sql}), {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0"),
        "left_semi",
    )
