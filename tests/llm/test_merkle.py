import random
from dataclasses import replace
from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col

from aerostrata.frames import literal_frame
from aerostrata.llm.merkle import (
    Manifest,
    MerkleScheme,
    build_manifest,
    root_from_proof,
    proof_digest,
)
from tests.llm.corpus import add_conflicting_columns, generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each input node's proof path: its left and right siblings at every level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        level = list(batched(nodes, fanout))
        for leaf_index, path in enumerate(paths):
            parent_index, position = divmod(leaf_index // span, fanout)
            path.append(
                (
                    "".join(level[parent_index][:position]),
                    "".join(level[parent_index][position + 1 :]),
                )
            )
        nodes, span = [digest(*children) for children in level], span * fanout
    return nodes[0], paths


def brute_force(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(row),
        )

    partitions = [
        list(partition)
        for _, partition in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        build_merkle_tree([hash_leaf(row) for row in partition], fanout)
        for partition in partitions
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], hash_leaf(row), subroot, root, path + subroot_path)
        for partition, (subroot, paths), subroot_path in zip(
            partitions, trees, subroot_paths, strict=True
        )
        for row, path in zip(partition, paths, strict=True)
    ]


def generate_corpus(sizes: dict[str | None, int]) -> list[tuple]:
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = random.Random(0).sample(range(-50, 5000), len(languages))
    return [
        (key, "web", lang, key % 7, generate_text(key, 3))
        for key, lang in zip(ids, languages, strict=True)
    ]


def table(spark, rows):
    return add_conflicting_columns(
        literal_frame(spark, rows, DOCUMENT_SCHEMA),
        "leaf",
        "root",
        "part",
        "tree",
        "number",
        "found",
    )


def assert_proofs(manifest: Manifest, rows: list[tuple]) -> None:
    actual = [
        (*row[:4], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force(rows, manifest.scheme.fanout), key=repr
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {"en": 9},
        {"en": 1, None: 1},
        {"en": 513, "fr": 64, None: 2, "": 8, **dict.fromkeys("abcZ𝔘Ａ", 1)},
    ],
    ids=["lone leaf", "run of one", "lone subroots", "two levels of subroots"],
)
def test_proofs_match_reference_implementation(spark, sizes):
    assert_proofs(
        build_manifest(table(spark, generate_corpus(sizes))), generate_corpus(sizes)
    )


def test_deep_unbalanced_tree_with_salted_ancestors_and_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = generate_corpus({"en": 300, "de": 1, "fr": 5})
    manifest = build_manifest(
        table(spark, rows).repartition(5), MerkleScheme(fanout=2), nodes_per_key=3
    )
    assert_proofs(manifest, rows)
    recomputed_df = manifest.proofs().select(
        "doc_id", root_from_proof(col("leaf"), col("proof")), proof_digest(col("proof"))
    )
    expected = {
        (key, root, digest(*map("".join, path)))
        for key, _, _, root, path in brute_force(rows, 2)
    }
    assert set(map(tuple, recomputed_df.collect())) == expected


def test_verifies_rows_with_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None,) * 5,
        (1, "", "en", 0, ""),
        (1, None, "en", None, None),
        *[(2, "é", "en", -1, "1:a")] * 3,
    ]
    rows += [(None, "web", "en", 9, generate_text(0, 300_000))]
    manifest = build_manifest(table(spark, rows))
    assert_proofs(manifest, rows)
    assert [row.verified for row in manifest.verify(table(spark, rows)).collect()] == [
        True
    ] * len(rows)


def test_saved_manifest_detects_modified_added_and_deleted_rows(spark, folder):
    rows = sorted(generate_corpus({"en": 20, "fr": 3}))
    build_manifest(table(spark, rows)).save(f"{folder}/manifest")
    manifest = Manifest.load(spark, f"{folder}/manifest")
    modified_row = (*rows[0][:4], "edited on purpose")
    added_row = (9999, *rows[1][1:])
    updated_df = table(spark, [modified_row, added_row, *rows[2:]])
    failed_by_id = {
        row.doc_id: row
        for row in manifest.verify(updated_df).collect()
        if not row.verified
    }
    assert failed_by_id.keys() == {modified_row[0], 9999} and failed_by_id[9999][
        1:
    ] == (None, None, manifest.root, None, None, False)
    assert failed_by_id[modified_row[0]].leaf == hash_leaf(rows[0]) and failed_by_id[
        modified_row[0]
    ].folded_root not in (None, manifest.root)
    assert sorted(map(tuple, manifest.missing(updated_df).collect())) == [
        (row[0], hash_leaf(row)) for row in rows[:2]
    ]


def test_trusted_root_detects_row_deleted_along_with_its_leaf(spark, folder):
    rows = generate_corpus({"en": 10, None: 2, "fr": 1})
    manifest = build_manifest(table(spark, rows))
    manifest.save(f"{folder}/whole")
    replace(manifest, leaves=manifest.leaves.filter(col("key") != rows[0][0])).save(
        f"{folder}/cut"
    )
    assert Manifest.load(spark, f"{folder}/whole", manifest.root).root == manifest.root
    assert (
        Manifest.load(spark, f"{folder}/cut").missing(table(spark, rows[1:])).isEmpty()
    )
    for name, root in (("cut", manifest.root), ("whole", digest("another dataset"))):
        with pytest.raises(ValueError, match="not that of the root"):
            Manifest.load(spark, f"{folder}/{name}", root)


def test_manifest_diff_reports_changes_and_skips_unchanged_partitions(spark):
    def build_release_manifest(*rows: tuple) -> Manifest:
        return build_manifest(
            table(spark, [(key, "web", lang, 0, text) for key, lang, text in rows])
        )

    unchanged_rows = [
        (1, "en", "a"),
        (2, "en", "b"),
        (3, "fr", "c"),
        (4, "fr", "copied"),
    ]
    old_manifest = build_release_manifest(
        *unchanged_rows, (5, "fr", ""), (6, "fr", "moved"), (None, None, "dropped")
    )
    new_manifest = build_release_manifest(
        *unchanged_rows, (5, "fr", None), (6, "de", "moved"), *[(4, "fr", "copied")] * 2
    )
    assert set(map(tuple, old_manifest.changes(new_manifest).collect())) == {
        (4, 0, 2),
        (5, 1, 1),
        (6, 1, 1),
        (None, 1, 0),
    }
    assert {
        row.key for row in new_manifest._leaves_apart_from(old_manifest, 1).collect()
    } == {3, 4, 5, 6}
    assert (
        old_manifest.changes(old_manifest).isEmpty()
        and build_release_manifest().changes(old_manifest).count() == 7
    )
    with pytest.raises(ValueError, match="schemes"):
        old_manifest.changes(replace(new_manifest, scheme=MerkleScheme(fanout=2)))


def test_empty_dataset_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert [
        row.verified
        for row in manifest.verify(table(spark, generate_corpus({"en": 1}))).collect()
    ] == [False]
    with pytest.raises(ValueError, match="two nodes"):
        MerkleScheme(fanout=1)
