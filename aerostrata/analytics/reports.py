"""Standard warehouse reports.

Each report aggregates the facts by their integer keys first and joins dimension attributes to the
small result, so only partial aggregates are shuffled, however skewed the cities are. Some accept a
precomputed aggregate, so that reports run together can share one scan of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    struct,
    transform,
    when,
    zeroifnull,
)

from aerostrata.functions.measures import (
    MILLION,
    covariance_to_correlation,
    rounded_ratio,
    sum_of_millionths,
)
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import POLLUTANTS

BAD_DAY_AQI = 3
BOARD_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3")

_HAS_BOTH_PARTICULATES = "pm2_5 IS NOT NULL AND pm10 IS NOT NULL"
_PRODUCTS = ("xy", "xx", "yy")


def _join_city_names(
    star: StarSchema, summary: DataFrame, *extra_sort_columns: str
) -> DataFrame:
    value_columns = [name for name in summary.columns if name != "ville_id"]
    joined = star.with_city(summary, "ville", "abbr").select(
        "ville", "abbr", *value_columns
    )
    return joined.orderBy("ville", *extra_sort_columns, "abbr")


def aggregate_facts(
    star: StarSchema, *keys: str, finer: DataFrame | None = None
) -> DataFrame:
    """Count ``facts`` and sum ``aqi_total`` by ``keys``, rolling up the finer-grained aggregate ``finer`` if given."""
    if finer is None:
        return star.facts.groupBy(*keys).agg(
            F.count("*").alias("facts"), F.sum("aqi").alias("aqi_total")
        )
    return finer.groupBy(*keys).agg(
        zeroifnull(F.sum("facts")).alias("facts"), F.sum("aqi_total").alias("aqi_total")
    )


def pollutant_stats(facts: DataFrame) -> DataFrame:
    """Compute each city's pollutant ``sums``, and the PM2.5 and PM10 moments of the ``n`` facts that have both."""
    sums = [
        struct(sum_of_millionths(name), F.count(name), avg(name)) for name in POLLUTANTS
    ]
    typed_sums = [
        total.cast("struct<millionths decimal(38, 0), n bigint, inexact double>")
        for total in sums
    ]
    moments = [
        f"{func}({column}) AS {func}_{column}"
        for column in "xy"
        for func in ("avg", "min", "max")
    ]
    moments += [
        "count(x) AS n",
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in _PRODUCTS),
    ]
    paired = facts.selectExpr(
        "*",
        f"if({_HAS_BOTH_PARTICULATES}, pm2_5, null) AS x",
        f"if({_HAS_BOTH_PARTICULATES}, pm10, null) AS y",
    )
    return paired.groupBy("ville_id").agg(
        array(*typed_sums).alias("sums"), *map(expr, moments)
    )


def totals(star: StarSchema, finer: DataFrame | None = None) -> DataFrame:
    """Return a single row with the fact count and the first and last dates that have facts."""
    per_date = star.with_date(aggregate_facts(star, "date_id", finer=finer))
    return per_date.agg(
        zeroifnull(F.sum("facts")).alias("total"),
        F.min("date_utc").alias("first_date"),
        F.max("date_utc").alias("last_date"),
    )


def total_readings(star: StarSchema, finer: DataFrame | None = None) -> DataFrame:
    """Return a single row with the fact count."""
    return aggregate_facts(star, finer=finer).selectExpr("facts AS total")


def date_coverage(star: StarSchema, finer: DataFrame | None = None) -> DataFrame:
    """Return a single row with the first and last dates that have facts, or nulls if there are none."""
    return totals(star, finer).drop("total")


def readings_per_city(star: StarSchema, finer: DataFrame | None = None) -> DataFrame:
    """Count facts per city, omitting cities with none."""
    return _join_city_names(
        star,
        aggregate_facts(star, "ville_id", finer=finer).selectExpr(
            "ville_id", "facts AS nb_mesures"
        ),
    )


def _format_latest_report(star: StarSchema, facts: DataFrame) -> DataFrame:
    return _join_city_names(
        star,
        facts.select("ville_id", "date_utc", "heure_utc", "aqi", *BOARD_POLLUTANTS),
    )


def latest_per_city(star: StarSchema, for_display: bool = False) -> DataFrame:
    """Return each city's latest fact. ``for_display`` rounds pollutants to one decimal and replaces nulls with 0."""
    timestamped = star.with_time(star.with_date(star.facts))
    latest = _format_latest_report(
        star,
        keep_first(timestamped, ["ville_id"], [desc("date_utc"), desc("heure_utc")]),
    )
    display_columns = {name: F.round(zeroifnull(name), 1) for name in BOARD_POLLUTANTS}
    return latest.withColumns(display_columns) if for_display else latest


def latest_by_max_ids(star: StarSchema) -> DataFrame:
    """Return the legacy "latest" report: the fact that has both a city's maximum date id and maximum time id.

    Ids follow load order and the two maxima may come from different facts, so cities can be missing
    or stale. This report is kept for comparison with legacy output during a migration.
    """
    max_fact = F.max(struct("date_id", "heure_id", "aqi", *BOARD_POLLUTANTS))
    matched = (
        star.facts.groupBy("ville_id")
        .agg(max_fact.alias("fact"), F.max("heure_id").alias("greatest_time"))
        .filter("fact.heure_id = greatest_time")
        .select("ville_id", "fact.*")
    )
    return _format_latest_report(star, star.with_time(star.with_date(matched)))


def pollutant_means(star: StarSchema, stats: DataFrame | None = None) -> DataFrame:
    """Compute the exact mean of each pollutant per city, rounded to two decimals. Only nulls are excluded."""
    per_city = pollutant_stats(star.facts) if stats is None else stats

    def compute_mean(agg: Column) -> Column:
        return coalesce(
            rounded_ratio(agg["millionths"], agg["n"] * MILLION, 2),
            F.round(agg["inexact"], 2),
        )

    columns = [f"means[{index}] AS avg_{name}" for index, name in enumerate(POLLUTANTS)]
    return _join_city_names(
        star,
        per_city.withColumn("means", transform("sums", compute_mean)).selectExpr(
            "ville_id", *columns
        ),
    )


def aqi_distribution(star: StarSchema, finer: DataFrame | None = None) -> DataFrame:
    """Count facts per city and observed AQI level."""
    level_counts = aggregate_facts(star, "ville_id", "aqi", finer=finer)
    return _join_city_names(
        star, level_counts.selectExpr("ville_id", "aqi", "facts AS nb"), "aqi"
    )


def worst_days(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the days with the highest mean AQI, grouped by city name, among those whose exact mean is at least 3.

    Rows are sorted by the rounded mean, with name and date as tie-breakers.
    """
    return (
        star.with_city(star.daily_aqi(), "ville")
        .groupBy("ville", "date_utc")
        .agg(F.sum("facts").alias("facts"), F.sum("aqi_total").alias("aqi_total"))
        .filter(col("aqi_total") >= col("facts") * BAD_DAY_AQI)
        .select(
            "ville",
            "date_utc",
            rounded_ratio(col("aqi_total"), col("facts"), 1).alias("aqi_moyen"),
        )
        .orderBy(desc("aqi_moyen"), "ville", "date_utc")
        .limit(count)
    )


def aqi_by_day_part(star: StarSchema, finer: DataFrame | None = None) -> DataFrame:
    """Return the fact count and mean AQI for each part of the UTC day, highest AQI first."""
    return (
        star.with_time(
            aggregate_facts(star, "heure_id", finer=finer), "periode_journee"
        )
        .groupBy("periode_journee")
        .agg(
            F.sum("facts").alias("nb"),
            rounded_ratio(F.sum("aqi_total"), F.sum("facts"), 2).alias("aqi_moy"),
        )
        .orderBy(desc("aqi_moy"), "periode_journee")
    )


def pm_correlation(star: StarSchema, stats: DataFrame | None = None) -> DataFrame:
    """Compute the correlation of PM2.5 and PM10 by city name; null where either is constant."""
    per_city = (
        pollutant_stats(star.facts.filter(_HAS_BOTH_PARTICULATES))
        if stats is None
        else stats.filter("n > 0")
    )

    def merge_comoments(a: str, b: str):
        """Add the within-city and between-city sums of products of deviations for cities that share a name."""
        between_cities = (
            f"sum(n * avg_{a} * avg_{b}) - sum(n * avg_{a}) * sum(n * avg_{b}) / sum(n)"
        )
        return expr(f"sum(n * {a}{b}) + if(count(*) > 1, {between_cities}, 0)")

    both_vary = expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y)")
    correlation = when(
        both_vary,
        covariance_to_correlation(*(merge_comoments(a, b) for a, b in _PRODUCTS)),
    )
    by_name = star.with_city(per_city, "ville").groupBy("ville")
    return by_name.agg(F.round(correlation, 3).alias("corr_pm")).orderBy("ville")
