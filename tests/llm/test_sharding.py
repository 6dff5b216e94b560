import math
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from aerostrata.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import add_conflicting_columns, make_documents


def collect_shard_assignments(sharded) -> dict:
    return {row.doc_id: (row.shard, row.slot) for row in sharded.collect()}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 64, 65, 1000, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted = spark.range(size).withColumn("position", permutation.position(col("id")))
    result = (
        permuted.withColumn("back", permutation.number(col("position")))
        .toArrow()
        .to_pydict()
    )
    assert sorted(result["position"]) == result["id"] == result["back"]


def reference_position(index: int, size: int, seed: int) -> int:
    height = math.ceil(math.sqrt(size))
    width = math.ceil(size / height)
    while True:
        for round_no in range(1, 9):
            (left, right), key = divmod(index, width), 42
            for part in (
                struct.pack("<q", seed),
                struct.pack("<i", round_no),
                struct.pack("<q", right),
            ):
                key = xxhash.xxh64_intdigest(part, key)
            index = (
                right * height
                + (left + int.from_bytes(key.to_bytes(8), signed=True)) % height
            )
        if index < size:
            return index


@pytest.mark.parametrize("size", [7, 101, 2000])
def test_shard_assignments_match_reference_feistel_permutation(spark, size):
    sharded = assign_shards(
        spark.range(0, 5 * size, 5).toDF("doc_id").repartition(3), 8, ["doc_id"], seed=9
    )
    assert collect_shard_assignments(sharded) == {
        5 * n: divmod(reference_position(n, size, 9), 8)[::-1] for n in range(size)
    }


def test_permutation_does_not_overflow_beyond_32_bits(spark):
    permutation = Permutation(3 * 10**11 + 7)
    permuted = spark.range(permutation.size - 200, permutation.size).withColumn(
        "position", permutation.position(col("id"))
    )
    for row in permuted.withColumn(
        "back", permutation.number(col("position"))
    ).collect():
        assert 0 <= row.position < permutation.size and row.back == row.id


def test_shuffle_is_well_mixed_seed_dependent_and_independent_of_partitioning(spark):
    docs = spark.range(0, 6000, 3).toDF("doc_id")
    baseline = collect_shard_assignments(assign_shards(docs, 4, ["doc_id"]))
    assert baseline == collect_shard_assignments(
        assign_shards(docs.repartition(7), 4, ["doc_id"])
    )
    reseeded = collect_shard_assignments(assign_shards(docs, 4, ["doc_id"], seed=1))
    assert sum(baseline[key] == reseeded[key] for key in baseline) < 10
    assert (
        abs(np.corrcoef(list(baseline), [slot for _, slot in baseline.values()])[0, 1])
        < 0.1
    )


def test_assigns_unique_slots_to_null_tied_and_duplicate_rows(spark):
    rows = [
        (None, None),
        (None, "x"),
        (1, ""),
        (2, "long " * 400_000),
        *[(7, "copy")] * 23,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "shard", "SLOT", "row_number", "with.dot"
    )
    result = assign_shards(docs, 8, ["doc_id"]).collect()
    assert sorted(row.slot * 8 + row.shard for row in result) == list(range(27))
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert [row.doc_id for row in sorted(result, key=lambda row: row.row_number)] == [
        row[0] for row in rows
    ]
    assert {row["_number"] for row in result} == {"extra"}


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), 8, ["doc_id"]).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), 0, ["doc_id"])


def test_shard_files_are_sorted_by_slot(spark, folder, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(assign_shards(spark.range(1000), 2, ["id"]), f"{folder}/out")
    part_files = sorted(Path(folder, "out", "shard=1").glob("*.parquet"))
    assert len(part_files) > 1
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(500))
