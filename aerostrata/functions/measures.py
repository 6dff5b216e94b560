"""Expressions and aggregates over the air-quality index and the pollutants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    covar_pop,
    expr,
    inline,
    isnan,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from aerostrata.schemas import MAX_TEXT_LENGTHS

MILLION = 1_000_000


def valid_concentration(pollutant: str) -> Column:
    """Return the concentration, or null if it is missing or a negative error sentinel."""
    return expr(f"if({pollutant} >= 0, {pollutant}, null)")


def is_loadable() -> Column:
    """Check whether a typed reading satisfies the warehouse constraints. Never null."""
    rules = [
        f"length({field}) BETWEEN 1 AND {max_length}"
        for field, max_length in MAX_TEXT_LENGTHS.items()
    ]
    rules += [
        "latitude IS NOT NULL",
        "longitude IS NOT NULL",
        "try_cast(aqi AS smallint) IS NOT NULL",
    ]
    return expr(f"({' AND '.join(rules)}) IS TRUE")


def sum_of_millionths(column: str) -> Column:
    """Aggregate values rounded to six decimal places into an exact sum, in millionths.

    The sum is a 38-digit decimal, so a city's facts cannot overflow it. Casting to decimal is slow, so it
    is used only for very large values or those near a rounding tie in the seventh decimal place. Returns
    null if any value has more than 22 integer digits (and therefore no fractional part).
    """
    scaled = f"{column} * 1e6"
    millionths = f"""
        CASE WHEN abs({column}) < 1e8 AND abs({scaled} - rint({scaled})) < 0.4D
             THEN CAST(rint({scaled}) AS bigint)
             ELSE CAST(try_cast({column} AS decimal(28, 6)) * {MILLION} AS decimal(28, 0)) END"""
    return expr(f"if(max(abs({column})) < 1e22, sum({millionths}), null)")


def rounded_ratio(total: Column, count: Column, decimal_places: int) -> Column:
    """Divide two integers exactly and round to ``decimal_places``, with ties away from zero."""
    scale = 10**decimal_places
    scaled_total = total.cast("decimal(38, 0)") * (2 * scale)
    dividend = when(total < 0, scaled_total - count).otherwise(scaled_total + count)
    divisor = count * 2
    return when(
        count > 0, ((dividend - dividend % divisor) / divisor / scale).cast("double")
    )


def has_multiple_values(column: str) -> Column:
    """Check whether a column has more than one distinct value in a group. Unaffected by rounding error."""
    return F.min(column) < F.max(column)


def covariance_to_correlation(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Convert a covariance to a correlation, clamped to [-1, 1] to guard against rounding error."""
    ratio = try_divide(covariance, sqrt(variance_x) * sqrt(variance_y))
    return when(~isnan(ratio), when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio))


def pearson(x: str, y: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation; null for a single row or a constant column."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        covariance_to_correlation(covar_pop(x, y), var_pop(x), var_pop(y)),
    )


def explode_cases(
    label_col: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Explode into one row per case, with the case name in ``label_col`` followed by the case's columns."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(field) for field, value in columns.items()),
        )
        for name, columns in cases.items()
    ]
    return inline(array(*structs))
