import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.frames import literal_frame
from aerostrata.llm.decontamination import WuManber, find_contamination
from aerostrata.llm.texts import PUNCTUATION_SPLIT_TABLE, WordSpans
from aerostrata.session import get_shared_folder
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    add_conflicting_columns,
    make_documents,
    generate_text,
)

phrases = st.lists(
    st.sampled_from(["a", "b", "c", "a" * 9, "a" * 8 + "b"]), max_size=250
)
short_phrases = phrases.map(lambda words: words[:7]).filter(bool)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for ngram in (item[n : n + 13] for n in range(max(len(item) - 12, bool(item)))):
            for start in (
                n for n in range(len(words)) if words[n : n + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {"None"}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def found(spark, texts, items, **options) -> list[tuple]:
    docs_df = add_conflicting_columns(
        make_documents(spark, list(enumerate(texts))), "n_words", "spans", "_more"
    )
    benchmark_df = add_conflicting_columns(
        literal_frame(spark, items, TABLE_SCHEMAS["benchmark"]), "window", "words"
    )
    rows = find_contamination(docs_df, benchmark_df, **options).collect()
    assert all(row["_found"] == "extra" for row in rows)
    return [
        (
            row.n_words,
            row.n_hit,
            [n for span in row.spans for n in range(*span)],
            row.item_ids,
            row.contaminated,
        )
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]


@settings(deadline=None)
@given(st.lists(short_phrases, min_size=1, max_size=6), st.lists(phrases, max_size=4))
def test_search_finds_all_matches_without_crossing_text_boundaries(patterns, texts):
    words = WordSpans(
        [" ".join(text).encode() for text in texts], PUNCTUATION_SPLIT_TABLE
    )
    expected = [
        (pattern_index, text_offset + start)
        for pattern_index, pattern in enumerate(patterns)
        for text_offset, text in zip(words.bounds, texts, strict=False)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert (
        sorted(
            zip(*WuManber(pa.array(map(" ".join, patterns))).search(words), strict=True)
        )
        == expected
    )


def test_search_skips_most_words_and_rejects_hash_collisions(monkeypatch):
    patterns = pa.array([generate_text(1, 13)])
    words = WordSpans([generate_text(1, 5000).encode()], PUNCTUATION_SPLIT_TABLE)
    hashed_positions = set()
    original_hashes = words.hashes
    monkeypatch.setattr(
        words,
        "hashes",
        lambda positions: hashed_positions.update(positions)
        or original_hashes(positions),
    )
    assert (
        WuManber(patterns).search(words)[1].tolist() == [0]
        and len(hashed_positions) < 1700
    )
    monkeypatch.undo()
    monkeypatch.setattr(
        WordSpans, "hashes", lambda _, positions: np.zeros(len(positions), np.uint64)
    )
    assert WuManber(patterns).search(words)[1].tolist() == [0]


@pytest.mark.parametrize("options", [{}, {"part_bytes": 3000}])
def test_contamination_matches_brute_force_across_item_lengths(spark, options):
    rng = random.Random(0)
    items = [(n, generate_text(n, n)) for n in range(25)] + [
        (100, generate_text(20, 20)),
        (3, generate_text(3, 3)),
        (7, None),
        (None, "Éa b"),
    ]
    texts = [None, "", "?!", "éa b", "Éa_B", "Éa", "b"]
    for n in range(60):
        passage = rng.choice(items[:25])[1].split()[rng.randint(0, 1) :]
        texts.append(
            f"{generate_text(100 + n, rng.randint(0, 400))}, {' - '.join(passage).upper()}.{generate_text(n, n % 3)}"
        )
    assert found(spark, texts, items, **options) == [
        brute_force(text, items) for text in texts
    ]


def test_partitioned_benchmark_does_not_materialize_corpus(spark):
    items = [(n, generate_text(n, 22)) for n in range(10)]
    shared_dir = Path(get_shared_folder(spark))
    texts = [
        f"{generate_text(100 + n, 3000)} {items[n % 10][1] if n % 3 else ''}"
        for n in range(100)
    ]
    existing_files = set(shared_dir.rglob("*.parquet"))
    assert found(spark, texts, items, part_bytes=2200) == [
        brute_force(text, items) for text in texts
    ]
    new_files = set(shared_dir.rglob("*.parquet")) - existing_files
    assert (
        len(
            {
                path.parent
                for path in new_files
                if path.parent.name.startswith("findings")
            }
        )
        == 5
    )
    assert sum(path.stat().st_size for path in new_files) < sum(map(len, texts)) / 20


def test_threshold_is_five_percent_and_long_texts_are_fully_scanned(spark):
    item = generate_text(1, 13)
    texts = [
        f"{generate_text(2, filler_words)} {item}"
        for filler_words in (247, 248, 400_000)
    ] + [generate_text(1, 12)]
    assert [
        (n_words, n_hit, contaminated)
        for n_words, n_hit, _, _, contaminated in found(spark, texts, [(1, item)])
    ] == [
        (260, 13, True),
        (261, 13, False),
        (400_013, 13, False),
        (12, 0, False),
    ]


def test_handles_duplicate_documents_and_empty_tables(spark):
    assert (
        found(spark, ["a a a"] * 2, [(1, "a a")])
        == [(3, 3, [0, 1, 2], ["1"], True)] * 2
    )
    assert found(spark, ["some words"], []) == [(2, 0, [], [], False)]
    assert found(spark, [], [(1, "some words")]) == []


def test_templated_patterns_produce_one_candidate_per_match():
    questions = [
        f"what is the sum of {n} and {n + 1} in the decimal system" for n in range(5000)
    ]
    matcher = WuManber(pa.array(questions))
    words = WordSpans(
        [text.encode() for text in (*questions[:50], questions[0].replace("1", "x"))],
        PUNCTUATION_SPLIT_TABLE,
    )
    assert (
        sorted(matcher.candidates(words)[0])
        == sorted(matcher.search(words)[0])
        == list(range(50))
    )


def test_shared_preamble_reports_all_item_ids(spark):
    preamble = generate_text(1, 30)
    items = [(n, f"{preamble} {generate_text(100 + n, 15)}") for n in range(40)]
    texts = [
        preamble,
        items[7][1],
        generate_text(107, 15),
        f"{generate_text(2, 50)} {preamble} {preamble}",
    ]
    assert found(spark, texts, items) == [brute_force(text, items) for text in texts]
