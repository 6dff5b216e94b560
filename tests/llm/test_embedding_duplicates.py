import math

import numpy as np
import pyarrow as pa
import pytest

from aerostrata.frames import literal_frame
from aerostrata.llm import embedding_duplicates
from aerostrata.llm.cross_polytope import CrossPolytope, hadamard
from aerostrata.llm.embedding_duplicates import embedding_groups
from aerostrata.llm.embedding_recall import measure_recall
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
NEAR_CERTAIN_PROBABILITY = 1 - 1e-9


def normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def sample_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    vectors, noise = normalize(vectors), rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def generate_cluster(
    rng: np.random.Generator, centre: np.ndarray, count: int, cosine: float
) -> np.ndarray:
    return sample_at_cosine(rng, np.tile(centre, (count, 1)), cosine)


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids, previous_ids = np.arange(len(vectors)), None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, len(vectors)).min(axis=1),
            component_ids,
        )
    return [
        (
            key,
            int(adjacency[key].sum()) - 1,
            int(component_ids[key]),
            component_ids[key] == key,
        )
        for key in range(len(vectors))
    ]


def collect_duplicate_groups(spark, rows, **options) -> list[tuple]:
    vectors_df = add_conflicting_columns(
        literal_frame(spark, rows, VECTOR_SCHEMA),
        "vector",
        "scope",
        "weight",
        "n_links",
        "kept",
    )
    groups_df = embedding_groups(vectors_df, **{"within": "label"} | options).orderBy(
        "vec_id"
    )
    return list(map(tuple, groups_df.collect()))


def to_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )


def test_fast_transform_matches_hadamard_matrix_and_rotation_preserves_inner_products():
    values = np.random.default_rng(0).standard_normal((16, 5))
    expected = (-1.0) ** np.bitwise_count(
        np.arange(16)[:, None] & np.arange(16)
    ) @ values
    rotated = CrossPolytope(0.9).rotated(values, 64)
    assert np.allclose(rotated @ rotated.T, values @ values.T, atol=1e-4)
    hadamard(values)
    assert np.allclose(values, expected)


def test_probes_are_lowest_cost_vertex_combinations():
    coordinates = np.random.default_rng(1).standard_normal((3, 64))
    magnitudes = np.abs(coordinates)
    vertices = 2 * np.arange(64) + (coordinates < 0)
    first, second, third = (magnitudes.max(axis=1, keepdims=True) - magnitudes) ** 2
    costs = first[:, None, None] + second[:, None] + third
    cells = (vertices[0][:, None, None] * 128 + vertices[1][:, None]) * 128 + vertices[
        2
    ]
    probed_cells = CrossPolytope(0.9, polytopes=3, probes=7, tables=1).cells(
        coordinates.reshape(1, -1)
    )
    assert (
        probed_cells.ravel().tolist()
        == cells.ravel()[np.argsort(costs, axis=None)[:7]].tolist()
    )


@pytest.mark.parametrize(
    ("length", "count"), [(8, 10**3), (64, 10**5), (64, 10**9), (300, 10**7)]
)
def test_tuned_lsh_meets_target_recall_at_threshold_across_sizes(length, count):
    rng = np.random.default_rng(length)
    hash_family = CrossPolytope.tuned(0.93, count, 0.99)
    base_vectors = rng.standard_normal((2000, length))
    hashed = [
        hash_family.hashed(pa.array(list(vectors))).to_pylist()
        for vectors in (base_vectors, sample_at_cosine(rng, base_vectors, 0.93))
    ]
    match_count = 0
    for left, right in zip(*hashed, strict=True):
        left_cells, right_cells = (
            np.reshape(side["cells"], (hash_family.tables, -1))
            for side in (left, right)
        )
        hamming_distance = (
            int.from_bytes(left["sketch"]) ^ int.from_bytes(right["sketch"])
        ).bit_count()
        match_count += (
            left_cells == right_cells[:, :1]
        ).any() and hamming_distance <= hash_family.sketch_reach
    assert match_count / len(base_vectors) > 0.98


@pytest.mark.parametrize("block_members", [16, 1000])
def test_groups_match_brute_force_for_duplicates_cliques_clusters_and_chains(
    spark, configure, block_members
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = np.random.default_rng(2)
    unrelated_vectors = rng.standard_normal((200, 24))
    chain = [unrelated_vectors[:1]]
    for _ in range(30):
        chain.append(sample_at_cosine(rng, chain[-1], 0.94))
    clusters = [
        generate_cluster(rng, unrelated_vectors[1], 80, cosine)
        for cosine in (0.995, 0.96)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                unrelated_vectors,
                *chain,
                *clusters,
                3 * clusters[1][:9],
                *[clusters[0][:2]] * 20,
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    actual = collect_duplicate_groups(
        spark,
        to_rows(vectors, labels),
        recall=NEAR_CERTAIN_PROBABILITY,
        block_members=block_members,
    )
    assert actual == brute_force(vectors, labels)


def test_default_settings_find_nearly_all_links_at_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((2000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            sample_at_cosine(rng, base_vectors[:1000], 0.930001),
            sample_at_cosine(rng, base_vectors[1000:], 0.929999),
        ]
    )
    link_counts = np.array(
        [
            row[1]
            for row in collect_duplicate_groups(
                spark, to_rows(vectors, np.zeros(4000, int))
            )
        ]
    ).reshape(2, 2, -1)
    assert link_counts[:, 0].mean() > 0.995 and not link_counts[:, 1].any()


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    original_gathered = embedding_duplicates._gathered
    shuffled_counts = []
    unrelated_vectors = rng.standard_normal((500, 64))
    vectors = np.vstack(
        [unrelated_vectors, generate_cluster(rng, unrelated_vectors[0], 1500, 0.995)]
    )

    def count_shuffled_vectors(probes_df, tile, member_columns):
        if "vector" in member_columns:
            shuffled_counts.append(probes_df.count())
        return original_gathered(probes_df, tile, member_columns)

    monkeypatch.setattr(embedding_duplicates, "_gathered", count_shuffled_vectors)
    labels = np.zeros(len(vectors), int)
    assert collect_duplicate_groups(spark, to_rows(vectors, labels)) == brute_force(
        vectors, labels
    )
    assert shuffled_counts and sum(shuffled_counts) < len(vectors)


@pytest.mark.parametrize(("wave_probes", "most_probes"), [(1, 8), (16, 16), (30, 24)])
def test_passes_cover_each_probe_once_and_stay_bounded_for_large_corpus(
    spark, wave_probes, most_probes
):
    hash_family = CrossPolytope.tuned(0.93, 10**9, 0.999)
    cells = list(range(hash_family.tables * hash_family.probes))
    index_df = literal_frame(spark, [(0, cells)], "scope int, cells array<bigint>")
    passes = embedding_duplicates._plan_passes(hash_family, wave_probes)
    assert [table for pass_tables in passes for table in pass_tables] == list(
        range(hash_family.tables)
    )
    assert max(map(len, passes)) * hash_family.probes == most_probes
    for pass_tables in (passes[0], passes[-1]):
        actual = (
            embedding_duplicates._explode_probes(index_df, hash_family, pass_tables)
            .select("cell", "table", "resides")
            .collect()
        )
        probes = [(cell, *divmod(cell, hash_family.probes)) for cell in cells]
        assert actual == [
            (cell, table, rank == 0)
            for cell, table, rank in probes
            if table in pass_tables
        ]


def test_handles_invalid_vectors_mixed_labels_and_dimensions_duplicate_keys_and_empty_tables(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (key, vector, 0) for key, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    rows += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
    ]
    rows += [
        (4, [1.0, 2.0], 1),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0, 0.0], 0),
    ]
    rows += [
        (None, [1.0, 2.0], 0),
        (8, [1.0] * 20_000, 0),
        (9, [1.0] * 19_999 + [2.0], 0),
    ]
    linked = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    singletons = [(key, 0, key, True) for key in (4, 5, 6, 7, *range(20, 34))]
    assert collect_duplicate_groups(spark, rows) == [
        (None, 0, None, True),
        *sorted(linked + singletons),
    ]
    assert collect_duplicate_groups(spark, rows[-7:-4], within=None) == [
        (4, 2, 4, True),
        (5, 2, 4, False),
        (6, 2, 4, False),
    ]
    assert collect_duplicate_groups(spark, []) == []


def test_measured_recall_matches_brute_force_for_low_recall_search(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((500, 64))
    vectors = np.vstack([base_vectors, sample_at_cosine(rng, base_vectors, 0.931)])
    labels = (rng.random(1000) < 0.1).astype(int)
    vectors_df = literal_frame(spark, to_rows(vectors, labels), VECTOR_SCHEMA)
    groups_df = embedding_groups(vectors_df, recall=0.5, within="label")
    recall = measure_recall(vectors_df, groups_df, within="label")
    assert recall == (
        sum(row.n_links for row in groups_df.collect()),
        sum(row[1] for row in brute_force(vectors, labels)),
    )
    sampled_recall = measure_recall(
        vectors_df, groups_df, within="label", sample_vectors=300
    )
    assert (
        recall.share < 0.9
        and sampled_recall.exact <= 300
        and sampled_recall.share == pytest.approx(recall.share, abs=0.1)
    )


def test_recall_ignores_invalid_vectors_and_deduplicates_keys(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1.0, 2.0, 0.0], 0),
        (4, None, 0),
    ]
    rows += [(5, [1.0, math.nan], 0), (6, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    vectors_df = add_conflicting_columns(
        literal_frame(spark, rows, VECTOR_SCHEMA), "vector", "scope", "links"
    )
    groups_df = literal_frame(
        spark, [(1, 1), (1, 1), (2, 1), (None, 0)], "vec_id bigint, n_links bigint"
    )
    assert measure_recall(vectors_df, groups_df, within="label") == (2, 2)
    assert measure_recall(vectors_df.limit(0), groups_df.limit(0)).share is None
