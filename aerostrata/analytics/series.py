"""Per-city time-series analyses: rolling means, pollution episodes, limit exceedances and AQI transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lead,
    max_by,
    row_number,
    struct,
    when,
    year,
)
from pyspark.sql.window import WindowSpec

from aerostrata.functions.measures import (
    MILLION,
    valid_concentration,
    sum_of_millionths,
)
from aerostrata.functions.times import DAY, epoch_day_to_date, start_of_hour
from aerostrata.operators.dedup import clean_timeline
from aerostrata.operators.star import StarSchema
from aerostrata.operators.timelines import (
    split_into_overlapping_blocks,
    with_trailing_day_totals,
)
from aerostrata.schemas import AQI_LEVELS

POOR_AQI = 4


def _city_hour_window() -> WindowSpec:
    """Return a per-city window over :meth:`StarSchema.hourly`, whose hourly grain bounds the partition size."""
    return Window.partitionBy("ville_id").orderBy("hour")


def rolling_particulates(readings: DataFrame) -> DataFrame:
    """Compute each city's trailing 24-hour mean PM2.5 and PM10 at every clean reading."""
    particulates = ["pm2_5", "pm10"]
    timeline = clean_timeline(readings, back=DAY).withColumns(
        {name: valid_concentration(name) for name in particulates}
    )
    means = [
        f"try_divide({name}_sum, {name}_count) AS {name}_mean" for name in particulates
    ]
    return with_trailing_day_totals(timeline, "abbr", particulates).selectExpr(
        "abbr", "timestamp_utc", "pm2_5_count", *means
    )


def ozone_daily_maximum(
    star: StarSchema, hours: int = 8, min_values: int = 6
) -> DataFrame:
    """Compute each city's daily maximum rolling ozone mean, over windows with at least ``min_values`` values.

    A window is assigned to the day of its last hour, which need not have a value itself. Values are
    shuffled once, by day, and only then exploded into the windows that contain them.
    """
    blocks = split_into_overlapping_blocks(
        star.hourly("o3").filter("o3 >= 0"), "hour", 24, back=hours - 1
    )
    window_ends = f"explode(sequence(greatest(hour, block * 24), least(hour + {hours - 1}, block * 24 + 23)))"
    daily_maxima = (
        blocks.repartition("ville_id", "block")
        .withColumn("last_hour", expr(window_ends))
        .groupBy("ville_id", "block", "last_hour")
        .agg(count("*").alias("values"), avg("o3").alias("mean"))
        .filter(col("values") >= min_values)
        .groupBy("ville_id", "block")
        .agg(count("*").cast("int").alias("windows"), F.max("mean").alias("max_8h_o3"))
    )
    return star.by_code(
        daily_maxima.select(
            "ville_id",
            epoch_day_to_date(col("block")).alias("date_utc"),
            "windows",
            "max_8h_o3",
        )
    )


def pollution_episodes(star: StarSchema, min_aqi: int = 3) -> DataFrame:
    """Find each city's runs of consecutive hours at or above ``min_aqi``, with their peak AQI and mean PM2.5."""
    polluted_hours = star.hourly("aqi", "pm2_5").filter(col("aqi") >= min_aqi)
    episodes = (
        polluted_hours.withColumn(
            "episode", col("hour") - row_number().over(_city_hour_window())
        )
        .groupBy("ville_id", "episode")
        .agg(
            start_of_hour(F.min("hour")).alias("first_hour"),
            start_of_hour(F.max("hour")).alias("last_hour"),
            count("*").alias("hours"),
            F.max("aqi").alias("peak_aqi"),
            start_of_hour(max_by("hour", struct("aqi", -col("hour")))).alias("peak_at"),
            avg(valid_concentration("pm2_5")).alias("mean_pm2_5"),
        )
    )
    return star.by_code(episodes.drop("episode"))


def interpolate_hourly_gaps(star: StarSchema, max_gap_hours: int = 6) -> DataFrame:
    """Return each city's hourly PM2.5, linearly interpolating gaps of up to ``max_gap_hours``."""
    next_observation = lead(struct("hour", "pm2_5")).over(_city_hour_window())
    observed = (
        star.hourly("pm2_5").filter("pm2_5 >= 0").withColumn("next", next_observation)
    )
    steps = f"explode(sequence(0, if(next.hour - hour - 1 <= {max_gap_hours}, next.hour - hour - 1, 0)))"
    interpolated = observed.withColumn("step", expr(steps)).select(
        "ville_id",
        start_of_hour(col("hour") + col("step")).alias("hour_utc"),
        expr(
            "if(step = 0, pm2_5, pm2_5 + (next.pm2_5 - pm2_5) * step / (next.hour - hour)) AS pm2_5"
        ),
        expr("step > 0 AS filled"),
    )
    return star.by_code(interpolated)


def exceedance_days(
    star: StarSchema, limit: float = 25, min_hours: int = 18
) -> DataFrame:
    """Count the days whose exact mean PM2.5 exceeds ``limit``, per city and year.

    Only days with at least ``min_hours`` hourly values are assessed.
    """
    exceeds_limit = sum_of_millionths("pm2_5") > count("*") * round(limit * MILLION)
    mean = coalesce(
        sum_of_millionths("pm2_5").cast("double") / (count("*") * MILLION), avg("pm2_5")
    )
    assessed_days = (
        star.hourly("pm2_5")
        .filter("pm2_5 >= 0")
        .groupBy("ville_id", floor(col("hour") / 24).alias("day"))
        .agg(
            count("*").alias("hours"),
            mean.alias("mean"),
            coalesce(exceeds_limit, mean > limit).alias("above"),
        )
        .filter(col("hours") >= min_hours)
        .withColumn("annee", year(epoch_day_to_date(col("day"))).cast("smallint"))
    )
    year_window = Window.partitionBy("ville_id", "annee").orderBy("above", "day")
    yearly_stats = (
        assessed_days.withColumn("streak", col("day") - row_number().over(year_window))
        .groupBy("ville_id", "annee", "above", "streak")
        .agg(
            count("*").alias("days"),
            count_if("above").alias("days_above"),
            F.max("mean").alias("mean"),
        )
        .groupBy("ville_id", "annee")
        .agg(
            F.sum("days").cast("int").alias("assessed_days"),
            F.sum("days_above").cast("int").alias("exceeding_days"),
            F.max("days_above").cast("int").alias("longest_streak"),
            F.max("mean").alias("worst_mean"),
        )
    )
    return star.by_code(yearly_stats)


def hourly_aqi_pairs(star: StarSchema) -> DataFrame:
    """Pair each hourly AQI level (``from_aqi``) with the next hour's (``to_aqi``), or null if that hour is missing."""
    levels = star.hourly("aqi").filter(col("aqi").isin(*AQI_LEVELS))
    next_hour, next_level = (
        lead(name).over(_city_hour_window()) for name in ("hour", "aqi")
    )
    to_aqi = when(next_hour == col("hour") + 1, next_level)
    return levels.select(
        "ville_id", "hour", col("aqi").alias("from_aqi"), to_aqi.alias("to_aqi")
    )


def aqi_transitions(star: StarSchema) -> DataFrame:
    """Compute each city's hour-to-hour AQI transition counts and their probabilities given the starting level."""
    transitions = hourly_aqi_pairs(star).filter("to_aqi IS NOT NULL")
    counts = transitions.groupBy("ville_id", "from_aqi", "to_aqi").agg(
        count("*").alias("transitions")
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("ville_id", "from_aqi")
    )
    return star.by_code(counts.withColumn("share", share))
