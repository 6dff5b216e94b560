"""Exact per-group order statistics for multiple columns, with two equivalent implementations.

:class:`SingleTaskStatistics` sorts each group as an array, so group sizes must be checked first.
:class:`DistributedStatistics` ranks distinct values across the cluster and supports groups of any size.
Nulls are ignored. Percentiles use the nearest-rank method: percentile p is the value at rank ceil(n * p / 100).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    collect_list,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from aerostrata.frames import checkpoint, checkpoint_and_count
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.numbering import rank_distinct_values


def _percentile_rank_sql(count_col: str, percent: int) -> str:
    return f"(CAST({count_col} AS bigint) * {percent} + 99) div 100"


@dataclass(frozen=True)
class _GroupStatistics:
    """Statistics of ``columns`` per ``group``, in long format with the source column name in ``label``."""

    group: Sequence[str]
    columns: Sequence[str]
    label: str

    @property
    def series(self) -> list[str]:
        """The key columns that identify a series of values."""
        return [*self.group, self.label]


class SingleTaskStatistics(_GroupStatistics):
    """Order statistics for groups that fit in a single task."""

    def percentiles(self, df: DataFrame, percents: Mapping[str, int]) -> DataFrame:
        """Return the value count ``n`` and one column per entry in ``percents`` for each non-empty series."""
        return (
            df.groupBy(*self.group)
            .agg(
                *(
                    expr(f"sort_array(collect_list({name})) AS {name}")
                    for name in self.columns
                )
            )
            .unpivot(list(self.group), list(self.columns), self.label, "_sorted")
            .withColumn("n", size("_sorted").cast("bigint"))
            .selectExpr(
                *self.series,
                "n",
                *(
                    f"{self._pick('_sorted', p)} AS {name}"
                    for name, p in percents.items()
                ),
            )
            .filter("n > 0")
        )

    def deviations(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return each ``id_col`` and ``value`` with its series' ``median`` and median absolute deviation (``mad``)."""
        sorted_deviations_sql = "sort_array(transform(_sorted, x -> abs(x - median)))"
        return (
            df.groupBy(*self.group)
            .agg(collect_list(struct(id_col, *self.columns)).alias("_rows"))
            .selectExpr(
                *self.group, *(f"_rows.{name}" for name in (id_col, *self.columns))
            )
            .unpivot([*self.group, id_col], list(self.columns), self.label, "value")
            .withColumn("_sorted", sort_array(array_compact("value")))
            .withColumn("n", size("_sorted"))
            .withColumn("median", expr(self._pick("_sorted", 50)))
            .withColumn("mad", expr(self._pick(sorted_deviations_sql, 50)))
            .select(*self.series, inline(arrays_zip(id_col, "value")), "median", "mad")
            .filter("value IS NOT NULL")
        )

    @staticmethod
    def _pick(sorted_array_sql: str, percent: int) -> str:
        """Build non-nullable percentile SQL; otherwise a later filter would be pushed down and repeat the sort."""
        return f"coalesce(get({sorted_array_sql}, CAST({_percentile_rank_sql('n', percent)} AS int) - 1), 0)"


class DistributedStatistics(_GroupStatistics):
    """Order statistics for groups of any size."""

    def percentiles(self, df: DataFrame, percents: Mapping[str, int]) -> DataFrame:
        """Return the value count ``n`` and one column per entry in ``percents`` for each non-empty series."""
        return self._pick(
            rank_distinct_values(self._long_form(df), self.series, "value"), percents
        )

    def deviations(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return each ``id_col`` and ``value`` with its series' ``median`` and median absolute deviation (``mad``)."""
        long_df = self._long_form(
            checkpoint(df.select(*self.group, id_col, *self.columns)), id_col
        )
        ranked = rank_distinct_values(long_df, self.series, "value")
        medians, series_count = checkpoint_and_count(
            self._pick(ranked, {"median": 50}).drop("n")
        )
        abs_deviations = lookup_join(
            ranked, medians, self.series, ["value"], count=series_count
        ).selectExpr(*self.series, "abs(value - median) AS value", "copies")
        mads = self._pick(
            rank_distinct_values(abs_deviations, self.series, "value", "copies"),
            {"mad": 50},
        ).drop("n")
        return lookup_join(
            long_df,
            medians.join(mads, self.series),
            self.series,
            [id_col],
            count=series_count,
        )

    def _long_form(self, df: DataFrame, *id_cols: str) -> DataFrame:
        return df.unpivot(
            [*self.group, *id_cols], list(self.columns), self.label, "value"
        ).filter("value IS NOT NULL")

    def _pick(self, ranked: DataFrame, percents: Mapping[str, int]) -> DataFrame:
        percentile_exprs = [
            expr(
                f"max(value) FILTER (WHERE rank <= {_percentile_rank_sql('group_size', percent)}) AS {name}"
            )
            for name, percent in percents.items()
        ]
        return ranked.groupBy(*self.series).agg(
            F.max("group_size").alias("n"), *percentile_exprs
        )
