"""Summary tables for dashboards: rollups, weekly profiles, rankings and daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    date_format,
    expr,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from aerostrata.frames import checkpoint
from aerostrata.functions.measures import explode_cases, valid_concentration
from aerostrata.functions.times import (
    epoch_day_to_date,
    day_part,
    to_utc_instant,
    weekday_number,
)
from aerostrata.operators.dedup import clean_timeline
from aerostrata.operators.numbering import with_rank
from aerostrata.operators.skew import HOT_KEY_THRESHOLD
from aerostrata.operators.star import StarSchema


def _mean_columns(*pollutants: str) -> list[Column]:
    return [avg(valid_concentration(name)).alias(f"mean_{name}") for name in pollutants]


def daily_summary(readings: DataFrame) -> DataFrame:
    """Summarise clean readings per city and UTC day: row count, mean and max AQI, and mean PM2.5, PM10 and NO2."""
    grouped = clean_timeline(readings).groupBy(
        "abbr", "day", epoch_day_to_date(col("day")).alias("date_utc")
    )
    aqi_metrics = [avg("aqi").alias("mean_aqi"), F.max("aqi").alias("max_aqi")]
    return grouped.agg(
        count("*").alias("row_count"),
        *aqi_metrics,
        *_mean_columns("pm2_5", "pm10", "no2"),
    ).drop("day")


def monthly_summary(star: StarSchema) -> DataFrame:
    """Return the fact count, number of days with data and mean AQI per city and month."""
    monthly_stats = (
        star.daily_aqi()
        .groupBy("ville_id", trunc("date_utc", "month").alias("month_start"))
        .agg(
            F.sum("facts").alias("facts"),
            count("*").cast("int").alias("days"),
            (F.sum("aqi_total") / F.sum("facts")).alias("mean_aqi"),
        )
    )
    return star.with_city(monthly_stats, "abbr", "pays").select(
        "abbr", "month_start", "pays", "facts", "days", "mean_aqi"
    )


def city_overview(star: StarSchema) -> DataFrame:
    """Return each city's fact count and first date, with the timestamp, AQI and PM2.5 of its latest fact."""
    reading = struct(
        to_utc_instant("date_utc", "heure_utc").alias("latest_at"), "aqi", "pm2_5"
    )
    per_city = (
        star.with_time(star.with_date(star.facts))
        .groupBy("ville_id")
        .agg(
            count("*").alias("nb_mesures"),
            F.min("date_utc").alias("first_date"),
            F.max(reading).alias("latest"),
        )
    )
    return star.with_city(per_city, "abbr", "ville").select(
        "abbr", "ville", "nb_mesures", "first_date", "latest.*"
    )


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up air quality at global, country and city level, overall and by year, quarter and month.

    Facts are pre-aggregated by city and month before being exploded into the twelve grouping sets.
    """
    monthly_stats = (
        star.with_date(star.facts)
        .groupBy("ville_id", trunc("date_utc", "month").alias("month"))
        .agg(
            count("*").alias("facts"),
            F.sum("aqi").alias("aqi_total"),
            F.max("aqi").alias("max_aqi"),
            F.sum(valid_concentration("pm2_5")).alias("pm_total"),
            count(valid_concentration("pm2_5")).alias("pm_count"),
        )
    )
    place_levels = {"all": lit("all"), "country": col("pays"), "city": col("abbr")}
    date_formats = {"year": "yyyy", "quarter": "yyyy-'Q'Q", "month": "yyyy-MM"}
    time_levels = {"all": lit("all")} | {
        level: date_format("month", fmt) for level, fmt in date_formats.items()
    }
    return (
        star.with_city(monthly_stats, "abbr", "pays")
        .select(
            "*",
            explode_cases(
                "time_level",
                {level: {"period": label} for level, label in time_levels.items()},
            ),
        )
        .select(
            "*",
            explode_cases(
                "place_level",
                {level: {"place": label} for level, label in place_levels.items()},
            ),
        )
        .groupBy("place_level", "place", "time_level", "period")
        .agg(
            F.sum("facts").alias("facts"),
            (F.sum("aqi_total") / F.sum("facts")).alias("mean_aqi"),
            F.max("max_aqi").alias("max_aqi"),
            try_divide(F.sum("pm_total"), F.sum("pm_count")).alias("mean_pm2_5"),
        )
    )


def weekday_hour_profile(star: StarSchema) -> DataFrame:
    """Compute each city's mean AQI, NO2 and ozone by weekday (derived from the date, 0 is Sunday) and UTC hour."""
    profile = (
        star.with_time(star.with_date(star.facts), "heure")
        .groupBy("ville_id", weekday_number("date_utc").alias("jour_semaine"), "heure")
        .agg(
            count("*").alias("facts"),
            avg("aqi").alias("mean_aqi"),
            *_mean_columns("no2", "o3"),
        )
    )
    return star.by_code(profile)


def solar_day_part_profile(star: StarSchema) -> DataFrame:
    """Compute each country's mean AQI, NO2 and ozone by part of the local solar day.

    Local time is UTC plus one hour for every 15 degrees east, rounded to the nearest hour. Facts are
    pre-aggregated to at most 24 rows per city before joining the city dimension.
    """
    measures = {
        "aqi": col("aqi"),
        "no2": valid_concentration("no2"),
        "o3": valid_concentration("o3"),
    }
    totals = [
        struct(F.sum(column).alias("total"), count(column).alias("n")).alias(name)
        for name, column in measures.items()
    ]
    hourly_stats = (
        star.with_time(star.facts, "heure")
        .groupBy("ville_id", "heure")
        .agg(count("*").alias("facts"), *totals)
    )
    local_hour = expr("pmod(heure + floor(longitude / 15 + 0.5), 24)")
    means = [
        try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.n")).alias(f"mean_{name}")
        for name in measures
    ]
    return (
        star.with_city(hourly_stats, "pays", "longitude")
        .groupBy("pays", day_part(local_hour).alias("periode_journee"))
        .agg(F.sum("facts").alias("facts"), *means)
    )


def monthly_city_ranking(
    star: StarSchema, crowd_limit: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Rank cities by descending monthly mean AQI, globally and per country, with the previous month's global rank."""
    monthly_stats = checkpoint(
        monthly_summary(star)
        .drop("facts", "days")
        .withColumn("cleanness", -col("mean_aqi"))
    )
    ranked = with_rank(
        monthly_stats, ["month_start", "pays"], "cleanness", "country_rank", crowd_limit
    )
    ranked = with_rank(ranked, ["month_start"], "cleanness", "world_rank", crowd_limit)
    city_window = Window.partitionBy("abbr").orderBy("month_start")
    has_previous_month = lag("month_start").over(city_window) == add_months(
        "month_start", -1
    )
    previous_rank = when(has_previous_month, lag("world_rank").over(city_window)).alias(
        "previous_rank"
    )
    return ranked.select(
        "abbr",
        "month_start",
        "pays",
        "mean_aqi",
        "world_rank",
        "country_rank",
        previous_rank,
    )
