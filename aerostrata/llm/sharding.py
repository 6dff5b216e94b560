"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

A row's position depends only on its row number, the row count and the seed. No lookup table is stored,
and a reader resuming at any slot can compute which row it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from aerostrata.llm.tables import unique_column_name, materialize

ROUNDS = 8

# monotonically_increasing_id() stores the row counter in this many low bits, with the partition id above them.
_ROW_BITS = 33


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of 0 to ``size - 1``, implemented as column expressions.

    The Feistel network's domain is a nearly square grid just large enough for ``size`` values (Black and
    Rogaway, 2002). Out-of-range results are re-enciphered until they are in range (cycle walking). The
    domain has fewer than ``sqrt(size)`` out-of-range values, and no walk visits one twice.
    """

    size: int
    seed: int = 0

    @property
    def _height(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    @property
    def _width(self) -> int:
        return max(-(-self.size // self._height), 1)

    def position(self, row_number: Column) -> Column:
        """Return the shuffled position of ``row_number``."""
        return self._walk(row_number, self._encipher)

    def number(self, position: Column) -> Column:
        """Return the original row number for a shuffled ``position``."""
        return self._walk(position, self._decipher)

    def _round_key(self, round_no: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_no, half), lit(self._height)
        )

    def _encipher(self, block: Column) -> Column:
        def apply_round(value: Column, round_no: Column) -> Column:
            left = _div(value, self._width)
            right = value % self._width
            return (
                right * self._height
                + (left + self._round_key(round_no, right)) % self._height
            )

        return aggregate(sequence(lit(1), lit(ROUNDS)), block, apply_round)

    def _decipher(self, block: Column) -> Column:
        def invert_round(value: Column, round_no: Column) -> Column:
            right = _div(value, self._height)
            return (
                pmod(value - self._round_key(round_no, right), lit(self._height))
                * self._width
                + right
            )

        return aggregate(sequence(lit(ROUNDS), lit(1)), block, invert_round)

    def _walk(self, start: Column, step: Callable[[Column], Column]) -> Column:
        iterations = array_repeat(lit(0), self._height * self._width - self.size)

        def cycle_walk(initial: Column) -> Column:
            result = aggregate(
                iterations,
                initial,
                lambda acc, _: when(acc < self.size, acc).otherwise(step(acc)),
            )
            return when(initial < self.size, initial).otherwise(result)

        # Wrap the first step in an array so it is evaluated once, although it is referenced three times.
        return transform(array(step(start.cast("bigint"))), cycle_walk)[0]


def _numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` numbered from 0 by ``order_by``, and its row count. Only per-partition counts are collected."""
    # Use the input partition id as the last sort key so that tied rows can be split across tasks.
    sort_keys = [*order_by, output_col]
    sorted_df = (
        df.withColumn(output_col, spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    return indexed.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    ), sum(row_counts.values())


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[Column | str], seed: int = 0
) -> DataFrame:
    """Add each row's zero-based ``row_number`` by ``order_by``, and its ``shard`` and ``slot`` after shuffling.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result is independent of
    the input partitioning, provided that distinct rows have distinct ``order_by`` keys. Ties and duplicate
    rows get consecutive numbers and therefore separate slots. Nulls sort first, other columns pass through
    unchanged, and empty input returns no rows. Existing columns with any of the three new names are
    overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_number_col = unique_column_name(df, "_number")
    position_col = unique_column_name(df, "_position")
    numbered, num_rows = _numbered(df, order_by, row_number_col)
    permuted = numbered.withColumn(
        position_col, Permutation(num_rows, seed).position(col(row_number_col))
    )
    shard_columns = {
        "row_number": col(row_number_col),
        "shard": (col(position_col) % num_shards).cast("int"),
        "slot": _div(col(position_col), num_shards),
    }
    return permuted.withColumns(shard_columns).drop(row_number_col, position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Many tasks can write one shard; its files, sorted by name, are in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
