import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from aerostrata.frames import literal_frame
from aerostrata.llm import hamming
from aerostrata.llm.hamming import (
    Cell,
    SegmentLayout,
    MultiIndex,
    nearest_codes,
    sign_code,
)
from tests.llm.corpus import add_conflicting_columns

CODE_SCHEMA = "vec_id bigint, code binary"


def generate_clustered_codes(count: int, length: int) -> list[bytes]:
    """Generate binary codes: one third identical, one third near-duplicates of those, and one third random."""
    rng = np.random.default_rng(length)
    flip_probabilities = np.repeat([0, 0.05, 0.5], count // 3)[:, None]
    bits = (rng.random((len(flip_probabilities), 8 * length)) < flip_probabilities) ^ (
        rng.random(8 * length) < 0.5
    )
    return [row.tobytes() for row in rng.permutation(np.packbits(bits, axis=1))]


def brute_force(codes: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def find_nearest(query: bytes) -> list[tuple]:
        return sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), key)
            for key, code in codes
        )[:k]

    return [
        (query_id, rank, key, distance)
        for query_id, code in queries
        for rank, (distance, key) in enumerate(find_nearest(code), 1)
    ]


def search(spark, codes, queries, k, **options) -> list[tuple]:
    input_dfs = (
        add_conflicting_columns(
            literal_frame(spark, rows, CODE_SCHEMA), "distance", "shard"
        )
        for rows in (codes, queries)
    )
    return sorted(map(tuple, nearest_codes(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize(
    ("length", "sizes"), [(1, {}), (8, {"cell_bytes": 4000}), (21, {})]
)
def test_search_matches_brute_force_including_ties(spark, length, sizes):
    codes = list(enumerate(generate_clustered_codes(900, length)))
    assert search(spark, codes, codes[::20], 12, **sizes) == brute_force(
        codes, codes[::20], 12
    )


def test_index_stores_each_code_once_per_segment_and_finds_close_neighbours_in_one_round(
    spark, monkeypatch
):
    codes = list(enumerate(dict.fromkeys(generate_clustered_codes(3000, 8))))
    index = MultiIndex(
        literal_frame(spark, codes, "id bigint, code binary"), 8, len(codes), 6400
    )
    queries_per_round = []
    piece_sizes = [
        row["count"] for row in index.entries.groupBy("cell", "piece").count().collect()
    ]
    assert (
        sum(piece_sizes) == len(codes) * index.layout.segments
        and max(piece_sizes) < 150
        and len(piece_sizes) > index.cell_count
    )
    original_probed = index._probed
    monkeypatch.setattr(
        index,
        "_probed",
        lambda queries_df, *args: queries_per_round.append(queries_df.count())
        or original_probed(queries_df, *args),
    )
    queries = [
        (key, (int.from_bytes(code) ^ 0b101).to_bytes(8)) for key, code in codes[:50]
    ] + [(-1, b"far away")]
    actual = index.nearest(
        literal_frame(spark, queries, "id bigint, code binary"), 1
    ).collect()
    assert sorted(
        (key, 1, neighbour_id, distance) for key, ((distance, neighbour_id),) in actual
    ) == sorted(brute_force(codes, queries, 1))
    assert queries_per_round == [51, 1]


def test_candidate_batch_size_does_not_affect_results(monkeypatch):
    batch = pa.record_batch(
        {
            "id": range(900),
            "code": generate_clustered_codes(900, 8),
            "bound": [64] * 900,
            "spent": [0] * 900,
        }
    )
    cell = Cell(SegmentLayout.of(8, 900, 900), 1, batch)
    expected = cell.search(batch[5:25], range(4), 4)
    monkeypatch.setattr(hamming, "_CANDIDATES_AT_ONCE", 50)
    assert cell.search(batch[5:25], range(4), 4) == expected and len(expected) == 80


def test_handles_nulls_duplicates_mixed_lengths_and_fewer_than_k_codes(spark):
    codes = [
        (1, b"\x00"),
        (1, b"\x00"),
        (1, b"\x0f"),
        (2, b"\xff"),
        (3, None),
        (4, b""),
        (None, b"\x00"),
        (5, b"ab"),
    ]
    queries = [
        (1, b"\x00"),
        (1, b"\x00"),
        (6, None),
        (None, b"\x00"),
        (7, b"ac"),
        (8, b"abc"),
    ]
    assert search(spark, codes, queries, 5) == [
        (1, 1, 1, 0),
        (1, 2, 2, 8),
        (7, 1, 5, 1),
    ]
    assert search(spark, [], queries, 5) == search(spark, codes, [], 5) == []


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 0.5, 2.0, -0.0, 3.0],
        [-1.0],
        [],
        None,
    ]
    vectors_df = literal_frame(
        spark, [(vector,) for vector in vectors], "v array<float>"
    )
    assert [row[0] for row in vectors_df.select(sign_code(col("v"))).collect()] == [
        b"\x86\x80",
        b"\x00",
        None,
        None,
    ]
