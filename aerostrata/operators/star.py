"""The star schema as four DataFrames, with helpers to build dimensions, look up surrogate keys and query facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dayofmonth,
    month,
    quarter,
    substring,
    year,
)

from aerostrata.functions.times import day_name, day_part, month_name, weekday_number
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.joins import lookup_join
from aerostrata.schemas import (
    CITY_FIELDS,
    VIEW_DATE_FIELDS,
    VIEW_FIELDS,
    VIEW_NAME,
    VIEW_TIME_FIELDS,
)


@dataclass(frozen=True)
class StarSchema:
    """A snapshot of the warehouse's fact and dimension tables.

    Dates (one row per calendar day) and times (1,440 rows at most) are always broadcast. Cities
    grow with the data, so they are joined after aggregation where possible and otherwise through
    :func:`lookup_join`, which checks their size.
    """

    facts: DataFrame
    cities: DataFrame
    dates: DataFrame
    times: DataFrame

    def with_date(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join on ``date_id`` to add the given date attributes (``date_utc`` by default)."""
        return df.join(
            broadcast(self.dates.select("date_id", *(columns or ["date_utc"]))),
            "date_id",
        )

    def with_time(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join on ``heure_id`` to add the given time attributes (``heure_utc`` by default)."""
        return df.join(
            broadcast(self.times.select("heure_id", *(columns or ["heure_utc"]))),
            "heure_id",
        )

    def with_city(self, summary: DataFrame, *columns: str) -> DataFrame:
        """Add the given city attributes (``abbr`` by default) to a summary with at most one row per city and hour."""
        return summary.join(
            self.cities.select("ville_id", *(columns or ["abbr"])), "ville_id"
        )

    def by_code(self, summary: DataFrame) -> DataFrame:
        """Replace ``ville_id`` with a leading ``abbr`` column in a summary with at most one row per city and hour."""
        return self.with_city(summary).select(
            "abbr", *(name for name in summary.columns if name != "ville_id")
        )

    def facts_with_city(self, *columns: str) -> DataFrame:
        """Return all facts with the given city attributes, using a skew-tolerant join."""
        return lookup_join(
            self.facts,
            self.cities.select("ville_id", *columns),
            ["ville_id"],
            ["date_id", "heure_id"],
        )

    def named_facts(self, *city_columns: str) -> DataFrame:
        """Return all facts with their natural key: ``abbr``, ``date_utc`` and ``heure_utc``."""
        return self.with_time(
            self.with_date(self.facts_with_city("abbr", *city_columns))
        )

    def hourly(self, *measures: str) -> DataFrame:
        """Return on-the-hour facts as ``ville_id``, ``hour`` (hours since the epoch) and ``measures``.

        A city has at most 8,784 such rows a year regardless of polling frequency, so a window over one
        city's hourly series is small.
        """
        hourly_facts = self.with_date(
            self.with_time(self.facts, "heure", "minute").filter("minute = 0")
        )
        return hourly_facts.selectExpr(
            "ville_id", "unix_date(date_utc) * 24L + heure AS hour", *measures
        )

    def split(self, cutoff: date) -> tuple[DataFrame, DataFrame]:
        """Split the facts into those dated before ``cutoff`` and those on or after it."""
        dated_facts = self.with_date(self.facts)
        return dated_facts.filter(col("date_utc") < cutoff), dated_facts.filter(
            col("date_utc") >= cutoff
        )

    def daily_aqi(self) -> DataFrame:
        """Return the row count (``facts``) and exact ``aqi_total`` per ``ville_id`` and ``date_utc``."""
        agg_exprs = [count("*").alias("facts"), F.sum("aqi").alias("aqi_total")]
        return self.with_date(
            self.facts.groupBy("ville_id", "date_id").agg(*agg_exprs)
        ).drop("date_id")

    def with_keys(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the three surrogate keys by joining on the natural keys."""
        return with_surrogate_keys(df, self.cities, self.dates, self.times, how)

    def view(self) -> DataFrame:
        """Return the denormalised view of all facts with their dimension attributes."""
        dated_facts = self.with_date(
            self.facts_with_city(*CITY_FIELDS), *VIEW_DATE_FIELDS
        )
        return self.with_time(dated_facts, *VIEW_TIME_FIELDS).select(*VIEW_FIELDS)

    def register_view(self) -> DataFrame:
        """Create or replace the session's temporary view for SQL queries, and return it."""
        view = self.view()
        view.createOrReplaceTempView(VIEW_NAME)
        return view


def with_surrogate_keys(
    df: DataFrame,
    cities: DataFrame,
    dates: DataFrame,
    times: DataFrame,
    how: str = "inner",
    spread: Sequence[str] = ("date_utc", "heure_utc"),
    city_count: int | None = None,
) -> DataFrame:
    """Add surrogate keys from the given dimensions by joining on ``abbr``, ``date_utc`` and ``heure_utc``.

    ``spread`` and ``city_count`` are passed to :func:`lookup_join` for the city dimension.
    """
    return (
        lookup_join(
            df, cities.select("abbr", "ville_id"), ["abbr"], spread, how, city_count
        )
        .join(broadcast(dates.select("date_utc", "date_id")), "date_utc", how)
        .join(broadcast(times.select("heure_utc", "heure_id")), "heure_utc", how)
    )


def build_city_members(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build one dimension row per city code, taking all attributes from its first row by ``order_by``."""
    return keep_first(df, ["abbr"], order_by).select(*CITY_FIELDS)


def weekday_columns(legacy: bool = False) -> dict[str, Column]:
    """Return the weekday number and name for ``date_utc``. Legacy numbering shifts every name one day earlier."""
    weekday = weekday_number("date_utc", legacy)
    return {"jour_semaine": weekday, "nom_jour": day_name(weekday)}


def build_date_members(df: DataFrame, legacy_weekdays: bool = False) -> DataFrame:
    """Build one dimension row per distinct ``date_utc``, with its calendar attributes."""
    date_parts = {
        "jour": dayofmonth,
        "mois": month,
        "trimestre": quarter,
        "annee": year,
    }
    attributes = {
        name: extract("date_utc").cast("smallint")
        for name, extract in date_parts.items()
    }
    attributes |= weekday_columns(legacy_weekdays) | {
        "nom_mois": month_name(month("date_utc"))
    }
    return df.select("date_utc").distinct().withColumns(attributes)


def build_time_members(df: DataFrame) -> DataFrame:
    """Build one dimension row per distinct ``heure_utc``, with its hour, minute and part of the day."""
    hour, minute = (
        substring("heure_utc", start, 2).cast("smallint") for start in (1, 4)
    )
    attributes = {"heure": hour, "minute": minute, "periode_journee": day_part(hour)}
    return df.select("heure_utc").distinct().withColumns(attributes)
