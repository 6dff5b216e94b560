"""Parse raw documents into typed readings, and CSV text into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    posexplode,
    sha2,
    size,
    struct,
    timestamp_seconds,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from aerostrata.frames import repartition_if_small, checkpoint_and_count
from aerostrata.functions.csv_fields import invalid_fields, parse_fields
from aerostrata.functions.documents import entry_count, parse_document
from aerostrata.operators.dedup import keep_first
from aerostrata.operators.joins import fits_broadcast
from aerostrata.schemas import CITY_FIELDS, CSV_FIELDS, READINGS_SCHEMA

LANDING_ORDER = ("landed_at", "landing_id")


def get_latest_landings(landings_df: DataFrame) -> DataFrame:
    """Return the latest landing for each path, shuffled into large partitions sorted by path."""
    return keep_first(landings_df, ["doc_path"], [desc(name) for name in LANDING_ORDER])


def get_current_files(landings_df: DataFrame) -> DataFrame:
    """Return the current file at each path: its latest landing, even if an older one had better data.

    Overwritten paths are found from the metadata columns alone. If they are few enough to broadcast, as
    in a compacted raw folder, the bodies are filtered map-side instead of being shuffled.
    """
    latest_id = F.max(struct(*LANDING_ORDER))["landing_id"].alias("_newest")
    paths_df = landings_df.groupBy("doc_path").agg(
        latest_id, F.count("*").alias("_landings")
    )
    overwritten_df, count = checkpoint_and_count(
        paths_df.filter("_landings > 1").drop("_landings")
    )
    if not fits_broadcast(overwritten_df, count):
        return get_latest_landings(landings_df)
    joined_df = repartition_if_small(landings_df, "landing_id").join(
        broadcast(overwritten_df), "doc_path", "left"
    )
    return joined_df.filter("_newest IS NULL OR _newest = landing_id").drop("_newest")


def count_landings(landings_df: DataFrame) -> DataFrame:
    """Count the ``landings`` and distinct content ``versions`` of each path. Only digests are shuffled."""
    versions = count_distinct(unhex(sha2("body", 256))).alias("versions")
    return landings_df.groupBy("doc_path").agg(F.count("*").alias("landings"), versions)


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, which unlike a projection is not inlined into downstream filters."""
    return explode(array(value))


def with_verdict(files_df: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and a ``verdict``: unreadable, no_entries, no_city or accepted."""
    verdict_sql = """
        CASE WHEN document IS NULL THEN 'unreadable'
             WHEN coalesce(array_size(document.entries), 0) = 0 THEN 'no_entries'
             WHEN document.abbr IS NULL THEN 'no_city'
             ELSE 'accepted' END"""
    parsed_df = files_df.withColumn(
        "document", _pushdown_barrier(parse_document("body"))
    )
    return parsed_df.withColumn("verdict", expr(verdict_sql))


def drop_accepted_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted files, keeping the raw text only where quarantine needs it."""
    return parsed_df.withColumn("body", expr("if(verdict = 'accepted', null, body)"))


def summarize_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return each file's verdict, its number of ``entries`` and how many of them are ``undated``."""
    total_count = entry_count(col("document"))
    dated_count = expr("coalesce(array_size(array_compact(document.entries.dt)), 0)")
    return parsed_df.select(
        "doc_path",
        "verdict",
        total_count.alias("entries"),
        (total_count - dated_count).alias("undated"),
    )


def nullify_duplicate_entries(parsed_df: DataFrame) -> DataFrame:
    """Null out entries whose timestamp recurs later in the same document. Preserves positions and needs no shuffle."""
    entries = col("document.entries")
    timestamps = col("document.entries.dt")

    def nullify_if_duplicate(entry: Column, index: Column) -> Column:
        following_timestamps = F.slice(timestamps, index + 2, size(timestamps))
        return when(array_contains(following_timestamps, entry["dt"]), None).otherwise(
            entry
        )

    deduplicated = when(
        size(array_distinct(timestamps)) < size(timestamps),
        transform(entries, nullify_if_duplicate),
    )
    return parsed_df.withColumn(
        "document",
        col("document").withField("entries", deduplicated.otherwise(entries)),
    )


def explode_readings(parsed_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return one row per timestamped entry, with ``source_cols``, its array index ``pos``, city, time and measures."""
    city_cols = [f"document.{field}" for field in CITY_FIELDS]
    entries_df = parsed_df.select(
        *source_cols, *city_cols, posexplode("document.entries").alias("pos", "entry")
    )
    timestamp = timestamp_seconds("entry.dt").alias("timestamp_utc")
    dated_df = entries_df.filter("entry.dt IS NOT NULL")
    return dated_df.select(
        *source_cols,
        "pos",
        *CITY_FIELDS,
        timestamp,
        "entry.main.aqi",
        "entry.components.*",
    )


def parse_archive_readings(files_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of raw files into the readings schema that the analyses expect."""
    parsed_df = with_verdict(files_df).withColumn("doc_kind", col("document.kind"))
    readings_df = explode_readings(parsed_df, "doc_path", "doc_kind", "landed_at")
    return readings_df.withColumn("aqi", col("aqi").try_cast("smallint")).to(
        StructType.fromDDL(READINGS_SCHEMA)
    )


def cast_csv_rows(df: DataFrame) -> DataFrame:
    """Cast the CSV fields to their types; other columns pass through.

    An invalid field becomes null and is listed in ``faults``, which is empty for a valid row. An
    invalid row keeps its original fields in the struct ``text``, with invalid UTF-8 replaced by U+FFFD.
    """
    passthrough_cols = [name for name in df.columns if name not in CSV_FIELDS]
    utf8_fields_sql = ", ".join(
        f"make_valid_utf8(text.{name}) AS {name}" for name in CSV_FIELDS
    )
    return (
        df.select(*passthrough_cols, struct(*CSV_FIELDS).alias("text"), *parse_fields())
        .withColumn("faults", invalid_fields("text"))
        .withColumn("text", expr(f"if(faults = '', null, struct({utf8_fields_sql}))"))
    )
