"""Sequence packing with hierarchical best-fit decreasing, to minimise the number of bounded-length sequences.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing.
Nearly full bins are final. The others become the items of the next round, which merges several groups,
until one group remains. Packing uses only ids and lengths; the other columns are joined back at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from aerostrata.llm.tables import (
    unique_column_name,
    materialize,
    materialize_with_metrics,
    partition_count_for_groups,
)
from aerostrata.operators.dedup import keep_first

_PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, group bigint, residual bigint"
)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin id and offset.

    A bin's id is the index of its first item.
    """
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        fit_index = bisect_left(free_spaces, length)
        if fit_index == len(free_spaces):
            free_space, bin_id = capacity, item_index
        else:
            free_space = free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[fit_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space - length not in bins_by_free_space:
            insort(free_spaces, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    return bin_ids, offsets


@dataclass(frozen=True)
class Packer:
    """Packs pieces into sequences of length at most ``capacity``.

    Each task packs about ``group_items`` pieces, and the next round merges ``fan_in`` groups. Bins with a fill
    ratio below ``full_share`` carry over to that round. In later rounds a task holds at most ``fan_in``
    bins per fill level, regardless of the total number of bins.
    """

    capacity: int
    group_items: int = 50_000
    fan_in: int = 32
    full_share: float = 0.995

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.group_items < 1 or self.fan_in < 2:
            raise ValueError(f"impossible settings: {self}")

    def _pack_group(self, items: pa.Table) -> pa.Table:
        """Pack one group into ``_PLACEMENT_SCHEMA`` rows. An underfull bin's first item has the fill as ``residual``."""
        items = items.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = items["length"].to_numpy()
        bin_ids, offsets = best_fit(lengths.tolist(), self.capacity)
        fill_levels = np.bincount(bin_ids, lengths, len(items)).astype(np.int64)
        is_final = (np.arange(len(items)) != bin_ids) | (
            fill_levels >= self.full_share * self.capacity
        )
        columns = [
            items["item"],
            items["item"].take(bin_ids),
            offsets,
            items["group"],
            pa.array(fill_levels, mask=is_final),
        ]
        return pa.table(columns, ["item", "bin", "offset", "group", "residual"])

    def _contenders(self, bins: DataFrame) -> DataFrame:
        """Select the candidate bins for this merge round. Best fit would leave all other bins unchanged.

        Best fit leaves at most one half-empty bin per previous group, and only those fit into another bin. So at
        most ``fan_in`` bins become merge targets, and among equally full bins it picks the last.
        """
        return keep_first(bins, ["group", "length"], [desc("item")], self.fan_in)

    def _places(
        self, items: DataFrame, num_groups: int, merging: bool = False
    ) -> DataFrame:
        """Return the final ``bin`` and ``offset`` of each ``item`` packed in this round, after all later rounds."""
        candidates = self._contenders(items) if merging else items
        grouped = candidates.repartition(
            partition_count_for_groups(items.sparkSession, num_groups), "group"
        ).groupBy("group")
        packed = grouped.applyInArrow(
            lambda group: self._pack_group(group), _PLACEMENT_SCHEMA
        )
        if num_groups == 1:
            return packed.select("item", "bin", "offset")
        packed = materialize(packed, "bins")
        underfull = packed.filter("residual IS NOT NULL").selectExpr(
            "item", "residual AS length", "group"
        )
        if merging:
            # Bins skipped in this round can still become merge targets, which keep their ids and offsets.
            underfull = materialize(
                underfull.union(items.join(packed, "item", "left_anti")), "underfull"
            )
        regrouped = underfull.withColumn("group", expr(f"group div {self.fan_in}"))
        bin_mapping = self._places(
            regrouped, -(-num_groups // self.fan_in), merging=True
        ).toDF("bin", "merged", "shift")
        remapped = packed.join(bin_mapping, "bin", "left")
        return remapped.selectExpr(
            "item",
            "coalesce(merged, bin) AS bin",
            "offset + zeroifnull(shift) AS offset",
        )

    def pack(self, pieces: DataFrame, length: str = "length") -> DataFrame:
        """Add each piece's ``sequence_id`` and ``offset`` within the sequence. Offsets are contiguous from 0.

        Pieces are never split or dropped: duplicate rows are placed separately, and a null length counts as 0.
        A length outside 0 to ``capacity`` raises ``ValueError``. Sequence ids and the placement of equal-length
        pieces depend on the input partitioning, but are stable across executor loss and repeated reads.
        Other columns are preserved unless they share a name with the two new ones. Empty input returns no rows.
        """
        id_col = unique_column_name(pieces, "_item")
        size_col = unique_column_name(pieces, "_size")
        sized = pieces.withColumns(
            {
                id_col: monotonically_increasing_id(),
                size_col: zeroifnull(length).cast("bigint"),
            }
        )
        invalid_count_expr = f"count_if({size_col} NOT BETWEEN 0 AND {self.capacity})"
        indexed, (num_pieces, num_invalid) = materialize_with_metrics(
            sized, "pieces", "count(*)", invalid_count_expr
        )
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces do not fit a sequence of {self.capacity}"
            )
        # Hash partitioning gives every group the same length distribution, regardless of input order.
        num_groups = max(-(-num_pieces // self.group_items), 1)
        items = indexed.select(
            id_col, size_col, pmod(xxhash64(id_col), lit(num_groups))
        ).toDF("item", "length", "group")
        placements = self._places(items, num_groups).toDF(
            id_col, "sequence_id", "offset"
        )
        return (
            indexed.drop("sequence_id", "offset")
            .join(materialize(placements, "places"), id_col)
            .drop(id_col, size_col)
        )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Concatenate the token ``ids`` of the packed pieces per ``sequence_id``, and list their source ``segments``."""
    parts = sort_array(collect_list(struct("offset", "length", key, "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )
