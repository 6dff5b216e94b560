"""Queries that transform raw documents into the clean CSV and its exports, end to end or step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.times import minute_columns
from aerostrata.operators import dedup, flatten
from aerostrata.plans import identities, trace
from aerostrata.plans.quarantine import Quarantine
from aerostrata.plans.site import Site
from aerostrata.schemas import CSV_FIELDS
from aerostrata.session import new_work_folder
from aerostrata.sources import replay
from aerostrata.sources.clean_csv import read_clean_readings
from aerostrata.sources.dataset import Dataset


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone, and return each archived file with its checksum and write counts.

    Many small files slow down every job, so the latest body of each path is copied byte for byte into large
    Parquet files. ``landings`` counts the writes to a path and ``versions`` counts its distinct bodies.
    """
    raw_zone = Dataset(spark, data_dir).raw_zone_copy(new_work_folder(spark, "compact"))
    landing_counts = flatten.count_landings(raw_zone.landings())
    raw_zone.compact()
    archived = raw_zone.archive().selectExpr(
        "*",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )
    columns = [
        "doc_path",
        "landing_id",
        "landed_at",
        "landings",
        "versions",
        "body_bytes",
        "body_sha256",
    ]
    return archived.join(landing_counts, "doc_path").select(*columns)


def trace_raw_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per raw file, the entries that become facts in a rebuild and those dropped at each step.

    An entry is dropped if it has no timestamp or city, is superseded by a later version for the same second, violates
    warehouse constraints, or follows another reading in the same minute. The counts sum to the file's entry count.
    """
    files = flatten.get_current_files(Dataset(spark, data_dir).landings())
    return trace.trace_files(files, new_work_folder(spark, "trace"))


def flatten_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten readable raw files into one typed row per timestamped entry, with its source path and position.

    The city comes from the document's envelope, missing fields are null, and rows are not
    deduplicated. ``pos`` is a zero-based index over all entries, including those without a timestamp.
    """
    classified_files = flatten.with_verdict(
        flatten.get_current_files(Dataset(spark, data_dir).landings())
    )
    readings = flatten.explode_readings(classified_files, "doc_path").withColumns(
        minute_columns()
    )
    return readings.select("doc_path", "pos", *CSV_FIELDS)


def dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one reading per city and second, with the number of versions of each.

    Overlapping documents repeat readings, sometimes with revised values. The row with the greatest path
    and position is kept in full, including nulls, regardless of when it landed.
    """
    return dedup.clean_readings_with_versions(Dataset(spark, data_dir).readings())


def dedup_first_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the warehouse grain, keeping the earliest loadable reading per city and minute.

    The last version of each second is selected first, then rows that violate warehouse constraints are
    dropped. ``collapsed`` counts the readings that remained in the minute at that point.
    """
    return dedup.first_per_minute(Dataset(spark, data_dir).readings())


def repair_city_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reading to its registered city, clean and export the result, and return the cleaned rows.

    A missing code is taken from the document's path, and a miscased code is matched if unambiguous. Name, country
    and coordinates then come from the registry, so no export drops the row. ``repair`` records what changed.
    """
    dataset = Dataset(spark, data_dir)
    site = Site(new_work_folder(spark, "identities"))
    quarantine = Quarantine(spark, site.quarantine)
    return identities.repair_identities(
        dataset.readings(), dataset.registry(), site.clean_csv, site.exports, quarantine
    ).rows
