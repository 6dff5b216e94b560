"""Data-quality checks: constraints, plausibility, and drift between the layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from aerostrata.frames import repartition_if_small, union_all
from aerostrata.functions.csv_fields import exceeds_text_limit, lacks_required_field
from aerostrata.functions.measures import explode_cases
from aerostrata.operators.dedup import first_per_minute, deduplicate_entries
from aerostrata.operators.flatten import cast_csv_rows
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.star import StarSchema
from aerostrata.schemas import AQI_LEVELS, CITY_FIELDS, MEASURES, MINUTE_KEY, POLLUTANTS

_FACT_KEY = ["ville_id", "date_id", "heure_id"]


def delivery_violations(deliveries: DataFrame, star: StarSchema) -> DataFrame:
    """Count the raw CSV rows that would violate a warehouse constraint, per ``delivery`` and rule."""
    is_valid = col("faults") == ""
    key_counts = (
        cast_csv_rows(repartition_if_small(deliveries, "row_no"))
        .groupBy(
            "delivery",
            is_valid.alias("valid"),
            *(when(is_valid, col(name)).alias(name) for name in MINUTE_KEY),
        )
        .agg(
            F.count("*").alias("rows"),
            count_if(~is_valid & lacks_required_field("text")).alias("required"),
            count_if(exceeds_text_limit("text")).alias("too_long"),
        )
    )
    joined = star.with_keys(key_counts, "left").join(
        star.facts.select(*_FACT_KEY, "fait_id"), _FACT_KEY, "left"
    )
    rules = {
        "required": "required",
        "too_long": "too_long",
        "invalid": "if(valid, 0, rows)",
        "duplicate_key": "if(valid, rows - 1, 0)",
        "unknown_city": "if(valid AND ville_id IS NULL, rows, 0)",
        "unknown_date": "if(valid AND date_id IS NULL, rows, 0)",
        "unknown_time": "if(valid AND heure_id IS NULL, rows, 0)",
        "already_stored": "if(fait_id IS NULL, 0, rows)",
    }
    counts = joined.groupBy("delivery").agg(
        *(F.expr(f"sum({expr}) AS {rule}") for rule, expr in rules.items())
    )
    return counts.unpivot("delivery", list(rules), "rule", "violations")


def delivery_changes(deliveries: DataFrame) -> DataFrame:
    """Count added, revised and unchanged facts per raw CSV ``delivery`` and city.

    Each fact is compared with the most recent earlier delivery that contained it. An incremental
    load inserts ``added`` facts and ignores ``revised`` ones, which require a reset.
    """
    typed = cast_csv_rows(repartition_if_small(deliveries, "row_no"))
    # Null out the key of invalid rows; filtering them first would evaluate the casts twice for every row.
    keyed = typed.withColumn("abbr", F.expr("if(faults = '', abbr, null)"))
    first_measures = min_by(struct(*MEASURES), "row_no").alias("measures")
    facts = (
        keyed.groupBy(*MINUTE_KEY, "delivery")
        .agg(first_measures, F.count("abbr").alias("valid"))
        .filter("valid > 0")
    )
    previous_measures = lag("measures").over(
        Window.partitionBy(*MINUTE_KEY).orderBy("delivery")
    )
    cases = {
        "added": "before IS NULL",
        "revised": "before <> measures",
        "unchanged": "before = measures",
    }
    grouped = facts.withColumn("before", previous_measures).groupBy("delivery", "abbr")
    return grouped.agg(
        *(count_if(F.expr(condition)).alias(case) for case, condition in cases.items())
    )


def _count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count checked rows and violations in a single pass over ``df``, returning one row per rule."""
    counts = df.agg(
        F.count("*").alias("checked"),
        *(count.alias(rule) for rule, count in rules.items()),
    )
    metrics = {
        rule: {"checked": col("checked"), "violations": col(rule)} for rule in rules
    }
    return counts.select(explode_cases("rule", metrics))


def warehouse_violations(star: StarSchema) -> DataFrame:
    """Check the warehouse for key violations, implausible measures and unreferenced dimension rows.

    Returns the number of rows ``checked`` and of ``violations`` for each rule.
    """
    facts = star.facts

    def build_id_lookup(table: DataFrame, column: str) -> DataFrame:
        return table.select(column).distinct().withColumn(f"has_{column}", lit(True))

    joined_facts = (
        lookup_join(
            facts,
            build_id_lookup(star.cities, "ville_id"),
            ["ville_id"],
            ["date_id", "heure_id"],
            "left",
        )
        .join(broadcast(build_id_lookup(star.dates, "date_id")), "date_id", "left")
        .join(broadcast(build_id_lookup(star.times, "heure_id")), "heure_id", "left")
    )
    row_rules = {
        "fact_references": " OR ".join(f"has_{column} IS NULL" for column in _FACT_KEY),
        "aqi_range": f"(aqi IN {AQI_LEVELS}) IS NOT TRUE",
        "negative_pollutant": f"least({', '.join(POLLUTANTS)}) < 0",
        "pm_order": "pm2_5 > pm10",
    }
    unique_keys = {"fact_id_unique": ["fait_id"], "fact_key_unique": _FACT_KEY}
    dimensions = {
        "unused_city": star.cities,
        "unused_date": star.dates,
        "unused_time": star.times,
    }
    results = [
        _count_violations(facts, {rule: F.count("*") - count_distinct(struct(*key))})
        for rule, key in unique_keys.items()
    ]
    results.append(
        _count_violations(
            joined_facts,
            {
                rule: count_if(F.expr(condition))
                for rule, condition in row_rules.items()
            },
        )
    )
    for (rule, dimension), column in zip(dimensions.items(), _FACT_KEY, strict=True):
        joined_dimension = dimension.join(
            build_id_lookup(facts, column), column, "left"
        )
        results.append(
            _count_violations(
                joined_dimension, {rule: count_if(isnull(f"has_{column}"))}
            )
        )
    return union_all(results)


def reconcile(readings: DataFrame, star: StarSchema) -> DataFrame:
    """Compare stored facts with a rebuild from ``readings``, counting matching and differing minutes per city-day."""
    rebuilt = first_per_minute(readings).select(
        *MINUTE_KEY, struct(*MEASURES).alias("rebuilt")
    )
    stored = star.named_facts().select(*MINUTE_KEY, struct(*MEASURES).alias("stored"))
    cases = {
        "same": "stored = rebuilt",
        "revised": "stored <> rebuilt",
        "only_stored": "rebuilt IS NULL",
        "only_rebuilt": "stored IS NULL",
    }
    grouped = stored.join(rebuilt, list(MINUTE_KEY), "full").groupBy("abbr", "date_utc")
    return grouped.agg(
        *(count_if(F.expr(condition)).alias(case) for case, condition in cases.items())
    )


def registry_drift(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the readings whose name, country or coordinates differ from the registry, per city code.

    This matters because the exports match on the name, and silently drop a city that was renamed.
    """
    variant_counts = (
        deduplicate_entries(readings.filter("abbr IS NOT NULL"), *CITY_FIELDS)
        .groupBy(*CITY_FIELDS)
        .count()
    )
    mismatch_rules = {
        "other_name": "ville IS DISTINCT FROM nom",
        "other_country": "pays IS DISTINCT FROM registered_pays",
        "other_place": "latitude IS DISTINCT FROM lat OR longitude IS DISTINCT FROM lon",
    }
    mismatch_counts = [
        F.expr(
            f"sum(if({condition}, count, 0)) FILTER (WHERE nom IS NOT NULL) AS {name}"
        )
        for name, condition in mismatch_rules.items()
    ]
    status = """
        CASE WHEN other_name IS NULL THEN 'unregistered'
             WHEN row_count = 0 THEN 'no_data'
             WHEN other_name + other_country + other_place > 0 THEN 'drifted'
             ELSE 'ok' END AS status"""
    return (
        variant_counts.join(
            registry.withColumnRenamed("pays", "registered_pays"), "abbr", "full"
        )
        .fillna(0, ["count"])
        .groupBy("abbr")
        .agg(F.sum("count").alias("row_count"), *mismatch_counts)
        .selectExpr("abbr", status, "row_count", *mismatch_rules)
    )
