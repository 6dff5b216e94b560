import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

from aerostrata.llm.texts import BATCH_BYTES, apply_text_udf


@pytest.mark.parametrize("limit", [BATCH_BYTES // 8, 3 * BATCH_BYTES])
def test_preserves_row_alignment_across_rebatching_and_task_retries(spark, limit):
    def measure_sizes(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")
        sizes = pc.binary_length(texts)
        return pa.StructArray.from_arrays(
            [sizes, pa.repeat(pc.sum(sizes), len(texts))], ["own", "portion"]
        )

    docs = spark.range(0, 40_000, 40, numPartitions=1).selectExpr(
        "id", "repeat('x', int(id)) AS text"
    )
    rows = docs.select(
        "id",
        apply_text_udf(
            measure_sizes, "struct<own: int, portion: bigint>", "text", limit
        ),
    ).collect()
    assert (
        [sizes.own for _, sizes in rows]
        == [length for length, _ in rows]
        == list(range(0, 40_000, 40))
    )
    assert limit / 2 < max(sizes.portion for _, sizes in rows) <= limit
