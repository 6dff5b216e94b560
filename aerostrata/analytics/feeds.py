"""Provider feed monitoring: retries, revisions, gaps, late-arriving data and stuck values."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from aerostrata.frames import checkpoint
from aerostrata.functions.measures import explode_cases
from aerostrata.functions.times import (
    DAY,
    HOUR,
    epoch_day_to_date,
    month_ranges,
    periods_since_epoch,
    start_of_hour,
    utc_date,
)
from aerostrata.operators.dedup import (
    ARRIVAL_ORDER,
    clean_timeline,
    deduplicate_entries,
)
from aerostrata.operators.numbering import with_group_row_number
from aerostrata.operators.skew import (
    HOT_KEY_THRESHOLD,
    transform_by_group_size,
    join_group_stats,
)
from aerostrata.operators.timelines import (
    find_constant_runs,
    split_into_overlapping_blocks,
    with_position_and_next,
    running_max_before,
    with_asof_match,
)
from aerostrata.schemas import MEASURES, POLLUTANTS, READING_KEY
from aerostrata.session import task_count
from aerostrata.sources.provider import RETRY_WAITS, recorded_outcomes


def retry_summary(calls: DataFrame) -> DataFrame:
    """Count successful, recovered and failed requests and total their backoff time, per endpoint and location."""
    backoff_seconds = element_at(
        lit(list(accumulate(RETRY_WAITS, initial=0))), col("attempts")
    )
    return (
        recorded_outcomes(calls)
        .groupBy("endpoint", "lat", "lon")
        .agg(
            count("*").alias("requests"),
            expr("count_if(answered) AS succeeded"),
            expr("count_if(answered AND attempts > 1) AS recovered"),
            expr("count_if(NOT answered) AS failed"),
            F.sum("attempts").alias("attempts"),
            F.sum(backoff_seconds).alias("wait_seconds"),
        )
    )


def run_summary(calls: DataFrame) -> DataFrame:
    """Count requested, successful and failed locations per endpoint and requested time range."""
    return (
        recorded_outcomes(calls)
        .groupBy("endpoint", "range_start", "range_end")
        .agg(
            count("*").alias("requests"),
            expr("count_if(answered) AS succeeded"),
            expr("count_if(NOT answered) AS failed"),
            F.sum("attempts").alias("attempts"),
        )
    )


def _reading_versions(readings: DataFrame, crowd_limit: int) -> DataFrame:
    """Return every version of each reading with its ``version_no``, ``measures`` and ``previous`` measures."""
    key = ["abbr", "date_utc", "timestamp_utc"]

    def select_versions(df: DataFrame) -> DataFrame:
        measures = struct(*MEASURES).alias("measures")
        return deduplicate_entries(df, *key, "landed_at", *MEASURES).select(
            *key, *ARRIVAL_ORDER, measures
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key).orderBy(*ARRIVAL_ORDER)
        version_columns = {
            "version_no": row_number().over(window),
            "previous": lag("measures").over(window),
        }
        return select_versions(df.repartition("abbr", "date_utc")).withColumns(
            version_columns
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        numbered = with_group_row_number(
            select_versions(df), key, ARRIVAL_ORDER, "version_no"
        )
        blocks = split_into_overlapping_blocks(
            numbered, "version_no", crowd_limit // 10 + 1, back=1
        )
        previous_measures = lag("measures").over(
            Window.partitionBy(*key, "block").orderBy("version_no")
        )
        repartitioned = blocks.repartition(task_count(df.sparkSession), *key, "block")
        return (
            repartitioned.withColumn("previous", previous_measures)
            .filter("own")
            .drop("block", "own")
        )

    dated = readings.filter("abbr IS NOT NULL").withColumn(
        "date_utc", utc_date("timestamp_utc")
    )
    return transform_by_group_size(
        dated, ["abbr", "date_utc"], process_regular_keys, process_hot_keys, crowd_limit
    )


def provider_revisions(
    readings: DataFrame, crowd_limit: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per measure that changed between consecutively ingested versions of a reading."""
    stack_args = ", ".join(
        f"'{name}', double(previous.{name}), double(measures.{name})"
        for name in MEASURES
    )
    unpivot_expr = (
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, old_value, new_value)"
    )
    return (
        _reading_versions(readings, crowd_limit)
        .filter("previous <> measures")
        .selectExpr(
            *READING_KEY,
            "int(version_no) AS version_no",
            unpivot_expr,
            "doc_path",
            "landed_at",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def city_attribute_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of city name, country and coordinates, which the city dimension does not keep."""
    timeline = clean_timeline(readings).withColumn(
        "attributes", struct("ville", "pays", "latitude", "longitude")
    )
    versions = checkpoint(find_constant_runs(timeline, "abbr", "attributes"))
    return with_position_and_next(versions, "abbr", "first").select(
        "abbr",
        col("position").cast("int").alias("version_no"),
        "attributes.*",
        timestamp_seconds("first").alias("valid_from"),
        timestamp_seconds("next").alias("valid_to"),
        "row_count",
    )


def stuck_feeds(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find each city's runs of at least ``min_hours`` with all eight pollutants unchanged and no gap over an hour."""
    timeline = clean_timeline(readings).withColumn("sample", struct(*POLLUTANTS))
    return (
        find_constant_runs(
            timeline, "abbr", "sample", max_gap=HOUR, min_seconds=min_hours * HOUR
        )
        .filter(coalesce(*(f"sample.{name}" for name in POLLUTANTS)).isNotNull())
        .select(
            "abbr",
            timestamp_seconds("first").alias("first_at"),
            timestamp_seconds("last").alias("last_at"),
            "row_count",
            "sample.pm2_5",
        )
    )


def join_snapshots_to_hourly(readings: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """As-of join each real-time snapshot to the latest prior hourly or backfill reading within ``max_age_hours``."""
    max_age_seconds = max_age_hours * HOUR
    hourly_reading = expr(
        "if(doc_kind IN ('hourly', 'backfill'), struct(timestamp_utc, aqi, pm2_5), null)"
    )
    joined = with_asof_match(
        clean_timeline(readings, back=max_age_seconds),
        "abbr",
        hourly_reading,
        max_age_seconds,
    )
    return joined.filter("doc_kind = 'snapshot'").selectExpr(
        *READING_KEY,
        "aqi",
        "pm2_5",
        "match.timestamp_utc AS hourly_at",
        "match.aqi AS hourly_aqi",
        "match.pm2_5 AS hourly_pm2_5",
    )


def missing_hour_ranges(readings: DataFrame) -> DataFrame:
    """Return the gaps in each city's on-the-hour readings as ranges that can be backfilled."""
    on_the_hour = readings.filter(
        col("abbr").isNotNull() & (unix_seconds("timestamp_utc") % HOUR == 0)
    )
    observed_hours = on_the_hour.select(
        "abbr", periods_since_epoch("timestamp_utc", HOUR).alias("hour")
    ).distinct()
    return (
        observed_hours.withColumn(
            "resumes", lead("hour").over(Window.partitionBy("abbr").orderBy("hour"))
        )
        .filter("resumes - hour > 1")
        .select(
            "abbr",
            start_of_hour(col("hour") + 1).alias("first_missing"),
            start_of_hour(col("resumes") - 1).alias("last_missing"),
            expr("resumes - hour - 1 AS hours"),
        )
    )


def monthly_completeness(
    readings: DataFrame, registry: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute the fraction of hours with at least one reading, per registered city and backfill month."""
    ranges = month_ranges(as_of, months)
    hours_by_month = {
        month.start.date(): int((month.end - month.start).total_seconds() + 1) // HOUR
        for month in ranges
    }
    calendar = explode_cases(
        "month_start",
        {start: {"expected_hours": lit(n)} for start, n in hours_by_month.items()},
    )
    coverage = (
        readings.filter(col("timestamp_utc").between(ranges[0].start, ranges[-1].end))
        .select("abbr", periods_since_epoch("timestamp_utc", HOUR).alias("hour"))
        .groupBy(
            "abbr",
            trunc(epoch_day_to_date(floor(col("hour") / 24)), "month").alias(
                "month_start"
            ),
        )
        .agg(count_distinct("hour").cast("int").alias("covered_hours"))
    )
    return (
        registry.select("abbr", calendar)
        .join(coverage, ["abbr", "month_start"], "left")
        .fillna(0, ["covered_hours"])
        .withColumn("share", col("covered_hours") / col("expected_hours"))
    )


def ingest_lateness(
    readings: DataFrame, crowd_limit: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Summarise ingestion delay and out-of-order rows per arrival date and document kind.

    A row is out of order if it arrived after a newer reading for the same city.
    """
    deduplicated = deduplicate_entries(
        readings, "abbr", "doc_kind", "landed_at", "timestamp_utc"
    )
    high_watermarks = running_max_before(
        readings.filter("abbr IS NOT NULL"), "abbr", "landed_at", "timestamp_utc", DAY
    )
    delay = unix_seconds("landed_at") - unix_seconds("timestamp_utc")
    return (
        join_group_stats(
            deduplicated,
            high_watermarks,
            ["abbr", "landed_at"],
            "row_count",
            crowd_limit,
        )
        .groupBy(
            utc_date("landed_at").alias("landed_date"),
            coalesce("doc_kind", lit("unknown")).alias("doc_kind"),
        )
        .agg(
            count("*").alias("row_count"),
            avg(delay).alias("mean_delay_s"),
            F.max(delay).alias("max_delay_s"),
            count_if(delay > DAY).alias("over_a_day"),
            count_if(col("maximum_before") > col("timestamp_utc")).alias(
                "out_of_order"
            ),
        )
    )
