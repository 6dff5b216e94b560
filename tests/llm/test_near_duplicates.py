import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.frames import literal_frame
from aerostrata.llm import near_duplicates
from aerostrata.llm.components import connected_components
from aerostrata.llm.minhash import MinHash
from aerostrata.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from tests.llm.corpus import add_conflicting_columns, make_documents, generate_text


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    sets = {key: shingles(text, size) for key, text in rows}
    pairs = combinations([key for key in sets if sets[key]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return sorted(
        (key, len(sets[key]), min_id, key == min_id)
        for key, min_id in find_connected_components(sets, edges).items()
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def collect_duplicate_groups(spark, rows, size, **options) -> list[tuple]:
    docs = add_conflicting_columns(
        make_documents(spark, rows), "kept", "component_id", "signature"
    )
    return list(
        map(
            tuple,
            duplicate_groups(docs, MinHash(size), **options)
            .orderBy("doc_id", "n_shingles")
            .collect(),
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\0 \t\n\x0b\xa0", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_sketch_counts_and_digests_match_distinct_shingles(texts, size):
    sketches = MinHash(size, bands=2).sketches(pa.array(texts, pa.string())).to_pylist()
    sets = [frozenset(shingles(text, size)) for text in texts]
    assert [sketch["n_shingles"] for sketch in sketches] == list(map(len, sets))
    digests = [sketch["digest"] for sketch in sketches]
    assert (
        len(set(digests)) == len(set(sets)) == len(set(zip(digests, sets, strict=True)))
    )


def test_signature_agreement_matches_theory_at_jaccard_threshold():
    minhash = MinHash(1)
    text_arrays = [
        pa.array(
            [
                f"{generate_text(n, 80)} {generate_text(n + offset, 10)}"
                for n in range(2000)
            ]
        )
        for offset in (5000, 9000)
    ]
    a, b = (
        minhash.as_matrix(minhash.sketches(texts).field("signature"))
        for texts in text_arrays
    )
    assert (a == b).mean() == pytest.approx(0.8, abs=0.005)
    assert (a == b).mean(axis=1).std() == pytest.approx(
        (0.8 * 0.2 / minhash.hashes) ** 0.5, rel=0.1
    )
    assert minhash.plausible(a == b).all()
    assert (
        (a == b)
        .reshape(-1, minhash.bands, minhash.band_rows)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rows = [
        (5, "a b c d e"),
        (4, "A b c D"),
        (9, "a b c d e f"),
        (1, "a b c"),
        (2, "É"),
        (3, "é"),
    ]
    assert collect_duplicate_groups(spark, rows, 1) == brute_force(rows, 1)
    assert [row[2] for row in brute_force(rows, 1)] == [1, 2, 3, 4, 4, 4]


def test_large_buckets_of_mostly_non_duplicates_match_brute_force(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    template = generate_text(0, 200)
    dissimilar_texts = [mutate_text(template, 10, seed) for seed in range(250)]
    rows = list(
        enumerate(
            [
                *dissimilar_texts,
                *(mutate_text(template, 6, seed) for seed in range(300, 400)),
            ]
        )
    )
    rows += [
        (1000 + n, mutate_text(generate_text(1, 200), 1, n)) for n in range(100)
    ] + [(2000, mutate_text(generate_text(1, 200), 12, 7))]
    expected = brute_force(rows, 2)
    assert 250 < sum(is_kept for *_, is_kept in expected) < 345
    assert collect_duplicate_groups(spark, rows, 2, block_members=16) == expected


def test_groups_variants_of_one_original_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_tile_links")
    original = generate_text(4, 200)
    rows = [
        (n, original if n == 700 else mutate_text(original, 10, n)) for n in range(2000)
    ]
    assert {
        component for _, _, component, _ in collect_duplicate_groups(spark, rows, 2)
    } == {0}


def test_handles_edge_case_texts_and_null_or_duplicate_keys(spark):
    long_text = generate_text(2, 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "one"),
        (6, "ONE "),
        (7, long_text),
        (8, long_text + " more"),
    ]
    rows += [
        (None, "one"),
        (9, "two words"),
        (9, "two words"),
        (10, "two words"),
        (10, "three more words"),
        (-1, "x"),
    ]
    result = collect_duplicate_groups(spark, [*rows, (11, "three more words")], 5)
    assert [(key, component, is_kept) for key, _, component, is_kept in result] == [
        (None, None, True),
        *((key, key, True) for key in (-1, 1, 2, 3, 4, 5)),
        (6, 5, False),
        (7, 7, True),
        (8, 7, False),
        *[(9, 9, True)] * 2,
        *[(10, 9, False)] * 2,
        (11, 9, False),
    ]
    assert [row[1] for row in result[2:10]] == [0, 0, 0, 0, 1, 1, 299_996, 299_997]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(3, 300)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (4, mutate_text(text, 2, 0)),
        (5, "other"),
        (None, text),
        (6, None),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows), "kept", "rows")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert deduplicated.select("doc_id", "kept").orderBy("doc_id").collect() == [
        (n, "extra") for n in (None, 2, 5, 6)
    ]


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, n) for n in range(100, 900)),
        (-3, 70),
        (70, -3),
    ]
    edges_df = literal_frame(
        spark, [*edges, (80, 80), (None, 81)], "a bigint, b bigint"
    )
    assert dict(connected_components(edges_df).collect()) == find_connected_components(
        {n for edge in edges for n in edge}, edges
    )
