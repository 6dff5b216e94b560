"""Trace whether each raw entry becomes a fact in a rebuild, or which step drops it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from aerostrata.functions.documents import entry_count
from aerostrata.functions.measures import is_loadable
from aerostrata.functions.times import MINUTE, periods_since_epoch
from aerostrata.operators.dedup import SOURCE_ORDER, clean_readings
from aerostrata.operators.flatten import explode_readings
from aerostrata.plans.clean import judge_files
from aerostrata.sources.versions import VersionLog

# Possible outcomes for an entry, in pipeline step order.
ENTRY_OUTCOMES = (
    "undated",
    "no_city",
    "superseded",
    "unloadable",
    "collapsed",
    "facts",
)


def classify_entry_outcomes(classified_files: DataFrame) -> DataFrame:
    """Return the ``doc_path``, ``pos`` and outcome (``fate``) of each entry in the readable files.

    Readings are deduplicated per city and second before ranking, and the dropped duplicates are marked
    superseded. This avoids skewing one task when many files repeat the same reading.
    """
    readings = (
        explode_readings(classified_files, "doc_path")
        .filter("abbr <> ''")
        .withColumn("loadable", is_loadable())
    )
    minute_window = Window.partitionBy(
        "abbr", periods_since_epoch("timestamp_utc", MINUTE), "loadable"
    )
    is_duplicate = row_number().over(minute_window.orderBy("timestamp_utc")) > 1
    load_outcome = (
        when(~col("loadable"), "unloadable")
        .when(is_duplicate, "collapsed")
        .otherwise("facts")
    )
    deduplicated = clean_readings(readings).select(
        *SOURCE_ORDER, load_outcome.alias("at_loading")
    )
    entries = classified_files.select(
        "doc_path",
        "document.abbr",
        posexplode("document.entries.dt").alias("pos", "dt"),
    )
    cleaning_outcome_sql = "CASE WHEN dt IS NULL THEN 'undated' WHEN abbr <> '' THEN 'superseded' ELSE 'no_city' END"
    joined = entries.selectExpr(
        *SOURCE_ORDER, f"{cleaning_outcome_sql} AS at_cleaning"
    ).join(deduplicated, list(SOURCE_ORDER), "left")
    return joined.select(
        *SOURCE_ORDER, coalesce("at_loading", "at_cleaning").alias("fate")
    )


def trace_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the :func:`classify_entry_outcomes` table in ``output_dir``, and return outcome counts per file."""
    spark = files.sparkSession
    classified_files = judge_files(files)
    outcomes = classify_entry_outcomes(classified_files)
    with VersionLog(spark, output_dir).write() as version_path:
        outcomes.write.parquet(version_path)
    count_exprs = [
        count_if(col("fate") == outcome).cast("int").alias(outcome)
        for outcome in ENTRY_OUTCOMES
    ]
    counts = (
        spark.read.schema(outcomes.schema)
        .parquet(version_path)
        .groupBy("doc_path")
        .agg(*count_exprs)
    )
    document = col("document")
    file_stats = [
        document.isNotNull().alias("readable"),
        zeroifnull(entry_count(document)).alias("entries"),
    ]
    return (
        classified_files.select("doc_path", *file_stats)
        .join(counts, "doc_path", "left")
        .fillna(0, list(ENTRY_OUTCOMES))
    )
