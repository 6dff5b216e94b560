import random
import re
from collections import Counter

import pytest

from aerostrata.frames import literal_frame
from aerostrata.llm.spelling import (
    group_variants,
    respell,
    rotation_prefixes,
    build_vocabulary,
    word_occurrences,
)
from tests.llm.corpus import add_conflicting_columns, make_documents


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def collect_variant_groups(spark, counts) -> list[tuple]:
    words = add_conflicting_columns(
        literal_frame(spark, counts, "word string, n bigint"),
        "form",
        "root",
        "best",
        "rarity",
        "prefix",
    )
    return sorted(map(tuple, group_variants(words).collect()))


def test_dense_vocabulary_with_repeated_letters_and_ties_matches_brute_force(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ab$é𝔘Ａ", [5, 5, 1, 1, 1, 1], k=rng.randint(0, 7)))
        for _ in range(1500)
    ]
    counts = {word: rng.choice([1, 1, 4, 5, 25, 125, 625, 3125]) for word in words}
    expected = brute_force(counts)
    assert collect_variant_groups(spark, counts.items()) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"x" * length: 5**length for length in range(1, 20)}
    assert collect_variant_groups(spark, counts.items()) == brute_force(counts)


def test_word_lengths_around_rotation_truncation_limit_match_brute_force(spark):
    rng = random.Random(1)
    base_words = [
        "".join(rng.choices("ab", k=length)) for length in (31, 32, 33, 63, 64, 65, 66)
    ]
    variants = [
        word[:n] + char + word[n + 1 :]
        for word in base_words
        for n in range(len(word))
        for char in ("", "c")
    ]
    counts = dict.fromkeys(variants, 1) | dict.fromkeys(base_words, 9)
    assert collect_variant_groups(spark, counts.items()) == brute_force(counts)


def test_matches_variant_of_very_long_word_in_linear_space(spark):
    long_word = "".join(random.Random(2).choices("abc", k=100_000))
    variant = long_word[:50_000] + long_word[50_001:]
    assert max(len(prefix) for prefix, _ in rotation_prefixes(long_word)) == 65
    expected = [
        (long_word, None, long_word, 50, 1, None),
        (variant, long_word, long_word, 5, 1, 50),
    ]
    assert collect_variant_groups(spark, [(long_word, 50), (variant, 5)]) == sorted(
        expected
    )


def test_handles_duplicates_nulls_and_empty_vocabulary_and_rejects_invalid_ratio(spark):
    counts = [
        ("word", 3),
        ("word", 2),
        ("ward", 1),
        (None, 9),
        ("wore", None),
        ("work", 0),
        ("wrod", 1),
    ]
    assert collect_variant_groups(spark, counts) == brute_force(
        {"word": 5, "ward": 1, "wrod": 1}
    )
    assert collect_variant_groups(spark, []) == []
    with pytest.raises(ValueError, match="circle"):
        group_variants(literal_frame(spark, counts, "word string, n bigint"), ratio=1)


def test_extracts_latin_words_from_full_text_and_lowercases_only_ascii(spark):
    long_text = "x " * 200_000 + "ENDINGS2endings"
    texts = [
        (1, None),
        (2, ""),
        (3, "ÉCOLES écoles Écoles×y"),
        (3, "ÉCOLES"),
        (None, long_text),
    ]
    words = [
        word
        for _, text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())
    ]
    occurrences = word_occurrences(
        add_conflicting_columns(make_documents(spark, texts), "word", "n")
    )
    assert Counter(row.word for row in occurrences.collect()) == Counter(words)
    assert dict(build_vocabulary(occurrences, fewest=2).collect()) == {
        "Écoles": 2,
        "endings": 2,
    }


def test_respell_replaces_variants_with_roots_and_preserves_case_and_whitespace(spark):
    canonical_text = "harbour écoles " * 40
    docs = make_documents(
        spark,
        [
            (1, canonical_text),
            (2, "Harbor,\r\nHARBOR  harbor2 𝔘 hArBoUr harbormaster Écoles ecoles"),
        ],
    )
    respelled = respell(
        docs, group_variants(build_vocabulary(word_occurrences(docs), fewest=1))
    )
    expected = "Harbour,\r\nHARBOUR  harbour2 𝔘 hArBoUr harbormaster Écoles écoles"
    assert dict(respelled.collect()) == {1: canonical_text, 2: expected}


def test_respell_preserves_null_empty_long_and_duplicate_rows_and_extra_columns(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    pairs = [("teh", "the"), ("teh", "then"), ("x", None), (None, "x"), ("the", "the")]
    variants = literal_frame(spark, pairs, "word string, root string")
    texts = [
        (1, None),
        (2, ""),
        (3, "teh end"),
        (3, "teh end"),
        (None, "x teh " * 200_000),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts), "word", "root", "_lot", "_corrections"
    )
    respelled = respell(docs, variants)
    extra_values = ("extra",) * (len(docs.columns) - 2)
    expected = [
        (key, text and text.replace("teh", "the"), *extra_values) for key, text in texts
    ]
    assert respelled.columns == docs.columns and Counter(
        map(tuple, respelled.collect())
    ) == Counter(expected)
    assert respell(make_documents(spark, []), variants).isEmpty()
