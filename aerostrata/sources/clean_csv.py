"""Read and write the clean CSV: 17 UTF-8 columns with a header, in one file or a folder of ordered part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from aerostrata.frames import checkpoint_with_metrics, empty_frame
from aerostrata.functions.times import iso_instant, minute_columns
from aerostrata.operators.joins import lookup_join
from aerostrata.schemas import (
    CITY_COLUMNS_DDL,
    CSV_FIELDS,
    POLLUTANT_COLUMNS_DDL,
    READING_KEY,
)
from aerostrata.sources import files
from aerostrata.sources.csv_records import read_records, recoded, split_fields
from aerostrata.sources.versions import VersionLog

# RFC 4180 quoting, with whitespace preserved and nulls written as empty fields. Part files are limited to
# about 60 MB for tools that load a whole file at once.
CSV_OPTIONS = {
    "maxRecordsPerFile": "500000",
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Sort key for on-disk row order. Shorter paths sort first so that part 10 follows part 9. The key is
# shuffled with every row, so the common path prefix is stripped to keep it small.
_POSITION_SQL = "struct(length(file) AS path_length, substring(file, {shared}) AS path, block, row) AS position"
_SOURCE_SCHEMA = "position struct<path_length int, path string, block bigint, row bigint>, file string, record string"

_CLEAN_CSV_SCHEMA = f"{CITY_COLUMNS_DDL}, timestamp_utc timestamp, date_utc date, heure_utc string, aqi int, {POLLUTANT_COLUMNS_DDL}"


def _overwrite_csv(sorted_df: DataFrame, path: str) -> str:
    with VersionLog(sorted_df.sparkSession, path).write() as folder:
        sorted_df.select(*CSV_FIELDS).write.options(**CSV_OPTIONS).csv(folder)
    return folder


def write_clean_csv(readings: DataFrame, path: str) -> str:
    """Overwrite the CSV at ``path`` with clean readings sorted by city and time, and return the output folder."""
    sorted_df = readings.orderBy(*READING_KEY).withColumns(minute_columns())
    return _overwrite_csv(
        sorted_df.withColumn("timestamp_utc", iso_instant("timestamp_utc")), path
    )


def write_csv_text(text_df: DataFrame, path: str) -> str:
    """Overwrite the CSV like :func:`write_clean_csv`, from rows whose 17 fields are already strings."""
    return _overwrite_csv(text_df.orderBy(*READING_KEY), path)


def locate_csv(spark: SparkSession, path: str) -> str | None:
    """Return the file or folder holding the current version of the CSV at ``path``, or None if there is none."""
    if files.has_glob_match(spark, f"{files.escape_glob(path)}/version=*"):
        return VersionLog(spark, path).current()
    return path if files.exists(spark, path) else None


def read_clean_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV written by :func:`write_clean_csv` into typed columns."""
    location = locate_csv(spark, path)
    if location is None:
        return empty_frame(spark, _CLEAN_CSV_SCHEMA)
    reader = spark.read.schema(_CLEAN_CSV_SCHEMA).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(files.escape_glob(location))


def read_csv_records(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = CSV_FIELDS,
    fallback_encoding: str | None = None,
) -> DataFrame:
    """Read each row's ``position``, source ``file``, raw ``record`` and requested ``fields`` as strings.

    Fields are resolved by name from each file's header (its first record) and returned in the first file's column
    order. For duplicate column names, the last is used. Missing columns and empty fields are null.
    A missing or empty CSV yields no rows. Records that are not valid UTF-8 are decoded with ``fallback_encoding``;
    without one, they keep their raw bytes and are flagged as invalid during type conversion.
    """
    location = locate_csv(spark, path)
    if location is None:
        return empty_frame(
            spark, ", ".join([_SOURCE_SCHEMA, *(f"{name} string" for name in fields)])
        )
    records = read_records(spark, location)
    if fallback_encoding:
        records = records.withColumn("text", recoded("text", fallback_encoding))
    first_records = records.groupBy("file").agg(
        F.min(struct("block", "row", "text")).alias("header")
    )
    headers, (file_count, first_header) = checkpoint_with_metrics(
        first_records.withColumn("names", split_fields("header.text")),
        "count(*)",
        "min_by(names, struct(length(file), file))",
    )
    fields_sql = ", ".join(f"'{name}'" for name in fields)
    indices_sql = f"transform(array({fields_sql}), name -> int(size(names) - nullif(array_position(reverse(names), name), 0)))"
    layouts = headers.selectExpr(
        "file", "header.row AS header_row", f"{indices_sql} AS places"
    )
    data_rows = lookup_join(
        records, layouts, ["file"], ["row"], count=file_count
    ).filter("row <> header_row")
    ordered_fields = dict.fromkeys(
        [*(name for name in first_header or () if name in fields), *fields]
    )
    return data_rows.withColumn("values", split_fields("text")).selectExpr(
        _POSITION_SQL.format(shared=len(files.absolute_path(spark, location))),
        "file",
        "text AS record",
        *(
            f"nullif(get(values, places[{fields.index(name)}]), '') AS {name}"
            for name in ordered_fields
        ),
    )


def read_csv_text(
    spark: SparkSession, path: str, fields: Sequence[str] = CSV_FIELDS
) -> DataFrame:
    """Return only the ``position`` and ``fields`` columns from :func:`read_csv_records`."""
    return read_csv_records(spark, path, fields).drop("file", "record")
