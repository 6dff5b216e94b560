"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The benchmark's word windows are broadcast as search patterns, so documents are scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from aerostrata.frames import union_all
from aerostrata.llm.arrays import members
from aerostrata.llm.tables import (
    unique_column_name,
    materialize,
    materialize_with_metrics,
)
from aerostrata.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    WordSpans,
    as_bytes,
    combine_hashes,
    lower_ascii,
    apply_text_udf,
    broadcast_method,
)
from aerostrata.operators.dedup import keep_first

WINDOW_WORDS = 13

# Windows are broadcast in parts of about this size; each part requires one scan of the documents.
PART_BYTES = 32 * 2**20

_BLOCK_WORDS = 3
_LANE_WORDS = 96
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCHES_SCHEMA = "struct<n_words: bigint, hits: array<int>, item_ids: array<string>>"


def _ngram_hashes(words: WordSpans, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each position in ``starts``."""
    indices = starts + np.arange(length)[:, None]
    return combine_hashes(*words.hashes(indices.ravel()).reshape(indices.shape))


def _pattern_sort_keys(
    words: WordSpans, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Build keys that sort n-grams by bucket, then by the hash of the full n-gram."""
    return buckets << 32 | (
        _ngram_hashes(words, starts, length) >> np.uint64(32)
    ).astype(np.int64)


class WuManber:
    """Word-level multi-pattern matcher (Wu and Manber, 1994).

    A window as long as the shortest pattern slides over the text. The hash of its last block of words
    indexes a shift table of safe skip distances, so most words are never read. When the shift is zero,
    the window's suffix and prefix hashes select a bucket of candidate patterns, and matches are
    verified word by word.

    Items generated from one template share a prefix and suffix, so a bucket can hold thousands of patterns.
    Buckets are therefore sorted, allowing a binary search instead of a linear scan.
    """

    def __init__(self, patterns: pa.Array):
        self.patterns = patterns
        words = WordSpans(as_bytes(patterns), PUNCTUATION_SPLIT_TABLE)
        self.lengths = words.counts
        self.distinct_lengths = np.unique(words.counts).tolist()
        self.shortest = self.distinct_lengths[0]
        self.block = min(_BLOCK_WORDS, (self.shortest + 1) // 2)
        self.slot_bits = int(np.clip(len(patterns).bit_length() + 5, 16, 26))
        max_shift = self.shortest - self.block + 1
        self.shifts = np.full(
            2**self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        starts = words.bounds[:-1]
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(words, starts + self.shortest - shift)] = shift
        self.keys, buckets = np.unique(
            self._bucket_keys(words, starts), return_inverse=True
        )
        sort_keys = np.empty(len(patterns), np.int64)
        for length in self.distinct_lengths:
            length_mask = self.lengths == length
            sort_keys[length_mask] = _pattern_sort_keys(
                words, starts[length_mask], buckets[length_mask], length
            )
        self.by_entry = np.argsort(sort_keys)
        self.entries = sort_keys[self.by_entry]

    def _slots(self, words: WordSpans, ends: np.ndarray) -> np.ndarray:
        return _ngram_hashes(words, ends - self.block, self.block) >> np.uint64(
            64 - self.slot_bits
        )

    def _bucket_keys(self, words: WordSpans, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix slot (high bits) and prefix hash (low bits) into a bucket key."""
        prefixes = _ngram_hashes(words, starts, self.block) >> np.uint64(self.slot_bits)
        return (
            self._slots(words, starts + self.shortest) << np.uint64(64 - self.slot_bits)
            | prefixes
        )

    def _stops(self, words: WordSpans) -> np.ndarray:
        """Return the end positions of windows with a zero shift. The scan is vectorized across text segments."""
        num_words = len(words.starts)
        ends = np.arange(self.shortest, num_words + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, num_words + 1)
        stops = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._slots(words, ends)]
            stops.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(stops)

    def candidates(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of each candidate match."""
        starts = self._stops(words) - self.shortest
        keys = self._bucket_keys(words, starts)
        buckets = np.searchsorted(self.keys, keys)
        has_bucket = self.keys.take(buckets, mode="clip") == keys
        starts = starts[has_bucket]
        buckets = buckets[has_bucket]
        remaining_words = (
            words.bounds[np.searchsorted(words.bounds, starts, "right")] - starts
        )
        pattern_ids, candidate_starts = [], []
        for length in self.distinct_lengths:
            fits = remaining_words >= length
            sort_keys = _pattern_sort_keys(words, starts[fits], buckets[fits], length)
            lower_bounds = np.searchsorted(self.entries, sort_keys)
            window_ids, offsets = members(
                np.searchsorted(self.entries, sort_keys, "right") - lower_bounds
            )
            selected = self.by_entry[lower_bounds[window_ids] + offsets]
            length_mask = self.lengths[selected] == length
            pattern_ids.append(selected[length_mask])
            candidate_starts.append(starts[fits][window_ids[length_mask]])
        return np.concatenate(pattern_ids), np.concatenate(candidate_starts)

    def search(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match. Matches never cross text boundaries."""
        pattern_ids, starts = self.candidates(words)
        candidates = zip(
            starts.tolist(),
            map(bytes.split, as_bytes(self.patterns.take(pattern_ids))),
            strict=True,
        )
        is_match = np.array(
            [
                words.between(start, start + len(expected)) == expected
                for start, expected in candidates
            ],
            bool,
        )
        return pattern_ids[is_match], starts[is_match]


def _first_with_same_items(item_ids: pa.Array) -> np.ndarray:
    """Map each window to the first with the same item ids, so a shared preamble's long id list is read once per text."""
    first_seen: dict[frozenset, int] = {}
    return np.array(
        [
            first_seen.setdefault(frozenset(ids), window_id)
            for window_id, ids in enumerate(item_ids.to_pylist())
        ]
    )


class _BenchmarkIndex:
    """An index of windows and their item ids, grouped by similar length so short windows do not limit every shift."""

    def __init__(self, windows: pa.Table):
        length_bins = np.log2(windows["words"].to_numpy()).astype(int)
        self.searches = []
        for group in (
            windows.filter(length_bins == length_bin)
            for length_bin in np.unique(length_bins)
        ):
            patterns = group["window"].combine_chunks()
            item_ids = group["item_ids"].combine_chunks()
            self.searches.append(
                (WuManber(patterns), item_ids, _first_with_same_items(item_ids))
            )

    def _occurrences(
        self, words: WordSpans
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """For each matcher, yield the matched word positions, plus the text indices and item ids of its matches."""
        for matcher, item_ids, canonical_windows in self.searches:
            pattern_ids, starts = matcher.search(words)
            match_ids, offsets = members(matcher.lengths[pattern_ids])
            match_text_ids = np.searchsorted(words.bounds, starts, "right") - 1
            text_ids, window_ids = np.unique(
                [match_text_ids, canonical_windows[pattern_ids]], axis=1
            )
            yield starts[match_ids] + offsets, text_ids, item_ids.take(window_ids)

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return a ``_MATCHES_SCHEMA`` struct for each text."""
        words = WordSpans(as_bytes(texts), PUNCTUATION_SPLIT_TABLE)
        is_hit = np.zeros(len(words.starts), bool)
        items_per_text = [set() for _ in range(len(texts))]
        for hit_words, text_ids, item_ids in self._occurrences(words):
            is_hit[hit_words] = True
            for text_id, ids in zip(
                text_ids.tolist(), item_ids.to_pylist(), strict=True
            ):
                items_per_text[text_id].update(ids)
        hits = np.flatnonzero(is_hit)
        offsets = np.searchsorted(hits, words.bounds)
        relative_hits = hits - np.repeat(words.bounds[:-1], np.diff(offsets))
        positions = pa.ListArray.from_arrays(
            offsets.astype(np.int32), relative_hits.astype(np.int32)
        )
        columns = [
            words.counts,
            positions,
            pa.array(map(sorted, items_per_text), pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hits", "item_ids"])


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct benchmark ``window``, its length in ``words`` and the ``item_ids`` that contain it."""
    words = regexp_extract_all(lower_ascii(col("text")), lit(_WORD_PATTERN), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("all")).filter(
        "size(all) > 0"
    )
    starts = sequence(lit(1), greatest(size("all") - window_words + 1, lit(1)))
    window_text = explode(
        transform(
            starts, lambda start: array_join(F.slice("all", start, window_words), " ")
        )
    )
    windows = items.select(
        "item_id",
        window_text.alias("window"),
        least(size("all"), lit(window_words)).alias("words"),
    )
    return windows.groupBy("window", "words").agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_matches(windows: DataFrame, text: str) -> Column:
    return apply_text_udf(
        broadcast_method(
            windows.sparkSession, _BenchmarkIndex(windows.toArrow()).findings
        ),
        _MATCHES_SCHEMA,
        text,
    )


def _find_matches_in_parts(
    docs: DataFrame, parts: list[DataFrame], text: str
) -> DataFrame:
    """Merge the matches from all ``parts`` of the windows by text ``digest``, omitting texts with no matches."""

    def match_part(windows: DataFrame) -> DataFrame:
        searched = docs.select(
            _digest(text).alias("digest"), _find_matches(windows, text).alias("found")
        )
        matched = searched.filter("size(found.hits) > 0").select("digest", "found.*")
        return materialize(keep_first(matched, ["digest"], ["digest"]), "findings")

    merged_fields = (
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("hits", "item_ids")
    )
    return materialize(
        union_all(map(match_part, parts))
        .groupBy("digest")
        .agg(struct(*merged_fields).alias("more")),
        "findings",
    )


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256))


def _hits_to_spans(hits: Column) -> Column:
    """Collapse sorted word positions into contiguous ``[start, stop)`` spans."""
    starts = F.filter(hits, lambda pos, i: ~get(hits, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(hits, lambda pos, i: ~get(hits, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item's ``text``, or the whole item if it is shorter.
    Every word in a matched window is a hit; ``spans`` lists the zero-based ranges of consecutive hits,
    with ``stop`` exclusive. ``item_ids`` holds the ``item_id`` of each matched item, sorted as strings.
    A document is contaminated if it has hits and they cover at least ``min_hit_percent`` percent of its words.

    Null and empty texts in either input have no words, and long texts are never truncated. An item with a null
    id produces hits but is not listed. Duplicate documents are preserved, duplicate items count once, an empty
    benchmark matches nothing, and empty ``docs`` give no rows. Input columns are kept unless an output column has
    the same name. A benchmark split into several parts needs one scan per part; matches are materialized, documents are not.
    """
    size_sql = "sum(octet_length(window) + 16 * size(item_ids))"
    windows, (total_bytes,) = materialize_with_metrics(
        benchmark_windows(benchmark, window_words), "windows", size_sql
    )
    num_parts = max(-(-total_bytes // part_bytes), 1)
    part_id = pmod(xxhash64("window"), lit(num_parts))
    matches_col, extra_col, digest_col = (
        unique_column_name(docs, name) for name in ("_found", "_more", "_digest")
    )
    matches = col(matches_col)
    extra_matches = col(extra_col)
    searched = docs.withColumn(
        matches_col, _find_matches(windows.filter(part_id == 0), text)
    )
    if num_parts > 1:
        extra_df = _find_matches_in_parts(
            docs,
            [windows.filter(part_id == part) for part in range(1, num_parts)],
            text,
        )
        extra_df = extra_df.toDF(digest_col, extra_col)
        joined = searched.withColumn(digest_col, _digest(text)).join(
            extra_df, digest_col, "left"
        )
        merged_fields = [
            sort_array(array_union(matches[name], extra_matches[name])).alias(name)
            for name in ("hits", "item_ids")
        ]
        merged = when(extra_matches.isNull(), matches).otherwise(
            struct(matches["n_words"].alias("n_words"), *merged_fields)
        )
        searched = joined.withColumn(matches_col, merged).drop(extra_col, digest_col)
    n_hit = size(matches["hits"]).cast("bigint")
    columns = {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "spans": _hits_to_spans(matches["hits"]),
        "item_ids": matches["item_ids"],
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= min_hit_percent * matches["n_words"]),
    }
    return searched.withColumns(columns).drop(matches_col)
