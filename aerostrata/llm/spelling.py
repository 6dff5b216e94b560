"""Group spelling variants under their canonical form using a permuterm index (Garfield, 1976).

A terminator is appended to each word, which is then rotated so that ``head + tail`` becomes ``tail $ head``. Two
words that differ by one edit after ``head`` have rotations made of a common prefix plus at most one character:

    carts  ->  ts$ca r        a substitution skips the last character of both rotations
    casts  ->  ts$ca s
    cats   ->  ts$ca          an insertion or deletion skips it in the longer one only

After sorting the rotations, each such prefix covers a range with at most one word per character of the alphabet,
all within edit distance 1 of each other. A single scan finds each word's neighbours without enumerating pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    nth_value,
    regexp_extract_all,
    when,
    xxhash64,
)

from aerostrata.frames import repartition_if_small
from aerostrata.llm.tables import (
    unique_column_name,
    materialize,
    materialize_with_metrics,
)
from aerostrata.llm.texts import limit_arrow_batch_size, lower_ascii
from aerostrata.operators.numbering import with_sorted_sequence

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# This byte never occurs in UTF-8.
TERMINATOR = b"\xff"

# How a rotation matches a prefix: exactly, or with one extra character. If that character repeats
# the previous one, deleting either gives the same word, so only the first deletion is counted.
_WHOLE, _SKIPS, _SKIPS_DOUBLE = range(3)

_DIGEST_BYTES = 16
_BATCH_ROWS = 20_000


def word_occurrences(
    docs: DataFrame,
    pattern: str = LATIN_WORD_PATTERN,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a (``key``, ``word``) row for every match of ``pattern`` in each full text, with A-Z lowercased.

    Null and empty texts produce no rows, duplicate rows are each counted, and other columns are ignored.
    """
    words = regexp_extract_all(lower_ascii(col(text)), lit(pattern), 0)
    return repartition_if_small(docs.select(key, text), key).select(
        key, explode(words).alias("word")
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = 6, fewest: int = 5
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``fewest`` occurrences, and its count ``n``."""
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.filter(col("n") >= fewest)


def _affixes(word: str, from_end: bool = False) -> list[bytes]:
    """Return the prefixes of ``word``, or its suffixes if ``from_end`` is set, indexed by length.

    Affixes at least as long as a hex digest are hashed, so rotating a very long word takes linear space and time.
    """
    affixes = [b""]
    digest = blake2b(digest_size=_DIGEST_BYTES)
    for length, character in enumerate(reversed(word) if from_end else word, start=1):
        digest.update(character.encode())
        if length < 2 * _DIGEST_BYTES:
            affixes.append((word[-length:] if from_end else word[:length]).encode())
        else:
            affixes.append(digest.hexdigest().encode())
    return affixes


def rotation_prefixes(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield the (prefix, match type) index entries for each rotation of ``word``."""
    heads = _affixes(word)
    tails = _affixes(word, from_end=True)
    for split in range(len(word) + 1):
        terminated_tail = tails[len(word) - split] + TERMINATOR
        yield terminated_tail + heads[split], _WHOLE
        if split:
            yield terminated_tail + heads[split - 1], (
                _SKIPS_DOUBLE
                if split > 1 and word[split - 1] == word[split - 2]
                else _SKIPS
            )


def _expand_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"rank": pa.int64(), "prefix": pa.binary(), "lies": pa.int8()})
    for batch in batches:
        entries = (
            (row["rank"], *entry)
            for row in batch.to_pylist()
            for entry in rotation_prefixes(row["word"])
        )
        for rows in batched(entries, _BATCH_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )


def _neighbour_stats(ranked: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and ``best`` neighbour rank for each word ``rank`` that has neighbours."""
    rotations = ranked.select("rank", "word").mapInArrow(
        _expand_rotations, "rank bigint, prefix binary, lies tinyint"
    )
    prefix_window = Window.partitionBy("prefix").orderBy("rank")
    unbounded_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "shorter": count_if(col("lies") == _WHOLE),
        "longer": count_if(col("lies") != _WHOLE),
        "insertions": count_if(col("lies") == _SKIPS),
        "leader": first("rank"),
        "runner_up": nth_value("rank", 2),
    }
    prefix_stats = rotations.repartitionByRange("prefix").withColumns(
        {
            name: aggregate.over(unbounded_window)
            for name, aggregate in aggregates.items()
        }
    )
    neighbour_count_expr = f"CASE lies WHEN {_WHOLE} THEN insertions WHEN {_SKIPS} THEN longer - 1 + shorter ELSE longer - 1 END"
    return (
        prefix_stats.filter("runner_up IS NOT NULL")
        .groupBy("rank")
        .agg(
            expr(f"sum({neighbour_count_expr}) AS n_near"),
            expr("min(if(rank = leader, runner_up, leader)) AS best"),
        )
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``rank`` to its root ``target`` by pointer jumping. Each iteration doubles the distance covered."""
    pointers = materialize(edges, "forms")
    changed = True
    while changed:
        next_hops = pointers.join(
            pointers.selectExpr("rank AS target", "target AS further"), "target", "left"
        )
        updated = next_hops.selectExpr(
            "rank", "coalesce(further, target) AS target", "further"
        )
        pointers, (changed,) = materialize_with_metrics(
            updated, "forms", "count(further)"
        )
        pointers = pointers.drop("further")
    return pointers


def group_variants(vocabulary: DataFrame, ratio: float = 5) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` in a vocabulary with counts ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is the
    neighbour count. A word's ``form`` is its most frequent neighbour, with count ``form_n``, if that count is at
    least ``ratio`` times its own; otherwise both are null. Ties are broken by ascending code point order.
    The ``root`` is the canonical form reached by following ``form`` transitively, or the word itself if it has none.

    Words are never truncated. Counts of duplicate words are summed. Null words and words without a positive
    count are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could lead in a circle"
        )
    word_counts = (
        vocabulary.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter("word IS NOT NULL AND n > 0")
    )
    # A lower rank means a preferred form, so only ranks need to be shuffled with the rotations.
    ranked, _ = with_sorted_sequence(
        materialize(word_counts, "vocabulary").withColumn("rarity", -col("n")),
        ["rarity", "word"],
        "rank",
    )
    ranked = materialize(ranked.drop("rarity"), "ranks")
    form_lookup = ranked.selectExpr("rank AS best", "word AS form", "n AS form_n")
    candidates = ranked.join(
        _neighbour_stats(ranked).join(form_lookup, "best"), "rank", "left"
    )
    meets_ratio = col("form_n") >= ratio * col("n")
    variants = materialize(
        candidates.withColumns(
            {name: when(meets_ratio, col(name)) for name in form_lookup.columns}
        ),
        "variants",
    )
    root_ranks = _resolve_roots(
        variants.filter("best IS NOT NULL").selectExpr("rank", "best AS target")
    )
    roots = root_ranks.join(
        ranked.selectExpr("rank AS target", "word AS root"), "target"
    )
    return variants.join(roots, "rank", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "zeroifnull(n_near) AS n_near",
        "form_n",
    )


def _respell_text(text: str, roots: dict[str, str]) -> str:
    def correct_word(match: re.Match) -> str:
        word = match[0]
        root = roots.get(word.encode().lower().decode())
        if root is None:
            return word
        if word.isupper():
            return root.upper()
        return root[:1].upper() + root[1:] if word[0].isupper() else root

    return re.sub(LATIN_WORD_PATTERN, correct_word, text)


def _respell_batch(texts: pa.Array, corrections: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), corrections.to_pylist(), strict=True)
    return pa.array(
        [
            _respell_text(text, dict(pairs)) if text and pairs else text
            for text, pairs in rows
        ],
        texts.type,
    )


def respell(docs: DataFrame, variants: DataFrame, text: str = "text") -> DataFrame:
    """Replace every Latin-script word in ``docs`` that matches a ``word`` in ``variants`` with its ``root``.

    Uppercase and capitalised words keep their casing, and all other characters are unchanged. A rare word may be
    spelled correctly, so filter ``variants`` first. They are joined, never collected: each text gets only its own.

    Null and empty texts, duplicate rows and other columns are preserved, and empty input returns no rows. Variants
    with a null word or root are ignored, and if a word has several roots the smallest is used.
    """
    limit_arrow_batch_size(docs.sparkSession)
    hash_col = unique_column_name(docs, "_lot")
    corrections_col = unique_column_name(docs, "_corrections")
    roots = (
        variants.groupBy("word").agg(F.min("root").alias("root")).filter("word <> root")
    )
    # Hash collisions are harmless: colliding texts just receive each other's corrections as well.
    words = word_occurrences(
        docs.select(xxhash64(text), text).toDF(hash_col, "text"), key=hash_col
    )
    matches_by_text = words.join(materialize(roots, "roots"), "word").groupBy(hash_col)
    corrections = materialize(
        matches_by_text.agg(collect_set(array("word", "root")).alias(corrections_col)),
        "corrections",
    )
    joined = docs.withColumn(hash_col, xxhash64(text)).join(
        corrections, hash_col, "left"
    )
    return joined.withColumn(
        text, arrow_udf(_respell_batch, "string")(text, corrections_col)
    ).drop(hash_col, corrections_col)
