"""Quarantine tables that hold rejected data so that it can be inspected and refetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aerostrata import schemas
from aerostrata.sources.table import Table

_READINGS_SCHEMA = (
    f"landing_id bigint, doc_path string, pos int, {schemas.CITY_COLUMNS_DDL}, timestamp_utc timestamp, "
    f"aqi int, {schemas.POLLUTANT_COLUMNS_DDL}, reason string"
)
_ROWS_SCHEMA = f"digest string, {schemas.CSV_TEXT_SCHEMA}, faults string, copies bigint"
_RECORDS_SCHEMA = "file string, record_no bigint, text string, faults string"
_UNREGISTERED_SCHEMA = f"code string, {schemas.READINGS_SCHEMA}"
_FACTS_SCHEMA = f"abbr string, date_utc date, heure_utc string, {schemas.FACTS_SCHEMA}"


class Quarantine:
    """Tables of rejected data, keyed so that rerunning a job creates no duplicates.

    ``files`` holds raw files with their body and verdict, and ``readings`` holds entries with a rejection reason.
    ``rows`` holds each invalid CSV row with its raw text, the names of its invalid fields, and the number of
    ``copies`` in the last CSV that contained it. ``records`` holds records rejected during consolidation, with
    their position in the source file. ``unregistered`` holds readings whose ``code`` matches no city. ``cities``
    and ``facts`` hold rows that could not be copied to another warehouse.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.files = Table(
            spark,
            f"{base_dir}/files",
            f"{schemas.LANDINGS_SCHEMA}, verdict string",
            ["landing_id"],
        )
        self.readings = Table(
            spark, f"{base_dir}/readings", _READINGS_SCHEMA, ["landing_id", "pos"]
        )
        self.rows = Table(spark, f"{base_dir}/rows", _ROWS_SCHEMA, ["digest"])
        self.records = Table(
            spark, f"{base_dir}/records", _RECORDS_SCHEMA, ["file", "record_no"]
        )
        self.unregistered = Table(
            spark, f"{base_dir}/unregistered", _UNREGISTERED_SCHEMA, ["doc_path", "pos"]
        )
        self.cities = Table(
            spark, f"{base_dir}/cities", schemas.DIM_CITY_SCHEMA, ["abbr"]
        )
        self.facts = Table(
            spark, f"{base_dir}/facts", _FACTS_SCHEMA, schemas.MINUTE_KEY
        )
        self.tables = (
            self.files,
            self.readings,
            self.rows,
            self.records,
            self.unregistered,
            self.cities,
            self.facts,
        )

    def list_rejected_files(self, classified_files: DataFrame) -> None:
        """Overwrite the ``files`` table with the rejected files. The input must cover all raw files."""
        self.files.replace(
            classified_files.filter("verdict <> 'accepted'").hint("rebalance")
        )

    def add_invalid_rows(self, typed_rows: DataFrame) -> None:
        """Upsert the typed CSV rows that failed validation into the ``rows`` table."""
        invalid_rows = (
            typed_rows.filter("faults <> ''")
            .groupBy("text", "faults")
            .agg(count("*").alias("copies"))
        )
        self.rows.upsert(
            invalid_rows.selectExpr(
                "sha2(to_json(text), 256) AS digest", "text.*", "faults", "copies"
            )
        )
