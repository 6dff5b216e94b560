import os
import random
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerostrata.frames import literal_frame
from aerostrata.llm.packing import Packer, best_fit, assemble_sequences
from aerostrata.llm.tables import partition_count_for_groups
from aerostrata.llm.tokens import Encoder, WordEncoder, tokenize_documents
from tests.llm.corpus import add_conflicting_columns, make_documents, generate_text

EDGE_CASE_FRAGMENTS = [
    "a",
    "Σ",
    "İ",
    "e\u0301",
    "\u0301",
    "'s",
    "'",
    "12",
    ".",
    "<|endoftext|>",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def encoders() -> list[Encoder]:
    return [
        encoder_cls(Path(tokenizer_file()).read_text("utf-8"), 1)
        for encoder_cls in (WordEncoder, Encoder)
    ]


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset, row.length or 0))
    for _, pieces in groupby(rows, lambda row: row.sequence_id):
        offsets, lengths = zip(
            *((row.offset, row.length or 0) for row in pieces), strict=True
        )
        assert (
            offsets == tuple(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    return len({row.sequence_id for row in rows})


def pack_and_count(spark, lengths: list, packer: Packer) -> int:
    rows = packer.pack(
        literal_frame(spark, [(length,) for length in lengths], "length int")
    ).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    return count_sequences(rows, packer.capacity)


@given(st.lists(st.integers(0, 20), max_size=60))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20), strict=True):
        candidate_loads = [load for load in bin_loads.values() if load + length <= 20]
        assert offset == bin_loads.get(bin_id, 0) == max(candidate_loads, default=0)
        bin_loads[bin_id] = offset + length


def test_multi_round_packing_is_near_optimal_on_sorted_input(spark):
    rng = random.Random(0)
    lengths = sorted(min(int(rng.lognormvariate(5, 1)) + 1, 1000) for _ in range(6000))
    assert (
        pack_and_count(spark, lengths, Packer(1000, group_items=500, fan_in=3))
        <= 1.005 * sum(lengths) / 1000
    )


def reference_packing(
    groups: dict[int, list[list[tuple]]], num_groups: int, packer: Packer
) -> list[list[tuple]]:
    """Return all bins as lists of (piece, length), carrying every underfilled bin into the next round."""
    finished, next_groups = [], {}
    for group_id, items in groups.items():
        bins = []
        for item in sorted(items, key=lambda item: (-fill_of(item), item[0])):
            candidates = [
                candidate
                for candidate in bins
                if fill_of(candidate) + fill_of(item) <= packer.capacity
            ]
            best_bin = max(reversed(candidates), key=fill_of, default=[])
            bins = [
                *(other for other in bins if other is not best_bin),
                best_bin + item,
            ]
        for pieces in bins:
            needs_repacking = (
                num_groups > 1 and fill_of(pieces) < packer.full_share * packer.capacity
            )
            (
                next_groups.setdefault(group_id // packer.fan_in, [])
                if needs_repacking
                else finished
            ).append(pieces)
    return finished + (
        reference_packing(next_groups, -(-num_groups // packer.fan_in), packer)
        if next_groups
        else []
    )


def fill_of(pieces: list[tuple]) -> int:
    return sum(length for _, length in pieces)


@pytest.mark.parametrize(
    "lengths",
    [range(1, 101), [26, 30, 45, 52, 52, 55, 55, 60, 100]],
    ids=["any", "few"],
)
def test_multi_round_packing_matches_reference(spark, lengths):
    packer = Packer(100, group_items=4, fan_in=3)
    input_rows = list(enumerate(random.Random(1).choices(lengths, k=320)))
    pieces = literal_frame(spark, input_rows, "id bigint, length int").coalesce(1)
    groups = {}
    for key, length, group_id in pieces.selectExpr(
        "*", "pmod(xxhash64(id), 80)"
    ).collect():
        groups.setdefault(group_id, []).append([(key, length)])
    rows = packer.pack(pieces).orderBy("sequence_id", "offset").collect()
    actual = [
        [(row.id, row.length) for row in sequence]
        for _, sequence in groupby(rows, lambda row: row.sequence_id)
    ]
    assert actual == sorted(reference_packing(groups, 80, packer))
    assert len(actual) < len(reference_packing(groups, 1, packer))


def test_later_rounds_merge_underfilled_bins_across_groups(spark):
    assert pack_and_count(spark, [1] * 90, Packer(100, group_items=6, fan_in=3)) == 1
    assert pack_and_count(spark, [60] * 90, Packer(100, group_items=6, fan_in=3)) == 90


def test_handles_edge_case_inputs_and_rejects_out_of_range_lengths(spark):
    assert pack_and_count(spark, [None, 0, 10, 10, 5, 5], Packer(10)) == 3
    assert pack_and_count(spark, [], Packer(10)) == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack_and_count(spark, [11, -1, 3], Packer(10))


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=40)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_encoder(encoders, texts):
    word_ids, full_text_ids = (
        encoder.ids(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert word_ids == full_text_ids


def test_word_encoder_preserves_ids_of_latin1_pairs_and_rejects_unsupported_tokenizers(
    encoders,
):
    word_encoder, full_text_encoder = encoders
    texts = pa.array(
        " ".join(f"a{chr(first)}{chr(second)}" for second in range(256))
        for first in range(256)
    )
    assert word_encoder.ids(texts) == full_text_encoder.ids(texts)
    with pytest.raises(ValueError, match="one by one"):
        WordEncoder(Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"), 1)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_document_tokens_round_trip_through_packed_sequences(spark, name, by_word):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(1, 30_000)),
        (None, "Émile 😀"),
        (6, "x"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [*rows, (6, "x")]), "piece", "ids"
    )
    pieces = tokenize_documents(docs, tokenizer_file(name), 1, 64, by_word).selectExpr(
        "*", "0 AS offset", "0 AS _item"
    )
    packed = Packer(64).pack(pieces)
    assert count_sequences(packed.collect(), 64) == assemble_sequences(packed).count()
    assert all(
        row.start == 64 * row.piece and row["_item"] == 0 for row in packed.collect()
    )
    actual = [
        (
            segment.piece,
            segment.doc_id,
            np.frombuffer(row.ids, "<u4")[segment.offset :][: segment.length].tolist(),
        )
        for row in assemble_sequences(packed).collect()
        for segment in row.segments
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected = [
            (start // 64, key, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
        assert sorted(piece for piece in actual if piece[1] == key) == expected * (
            2 if key == 6 else 1
        )


def test_packs_all_groups_when_groups_outnumber_partitions(spark):
    pieces = spark.range(3000).selectExpr("id", "1 + id * 37 % 100 AS length")
    assert (
        partition_count_for_groups(spark, 1) == 2
        and partition_count_for_groups(spark, 150)
        == partition_count_for_groups(spark, 10**6)
        < 150
    )
    packed = Packer(100, group_items=20, fan_in=16).pack(pieces).collect()
    assert (
        sorted(row.id for row in packed) == list(range(3000))
        and count_sequences(packed, 100) < 1800
    )
