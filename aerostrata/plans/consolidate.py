"""Merge and deduplicate clean CSV files written or appended to by different tools, accounting for every record."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from aerostrata.frames import checkpoint_with_metrics, union_all
from aerostrata.operators.flatten import cast_csv_rows
from aerostrata.operators.numbering import with_group_row_number
from aerostrata.plans.quarantine import Quarantine
from aerostrata.schemas import CSV_FIELDS, READING_KEY
from aerostrata.session import run_in_parallel
from aerostrata.sources.clean_csv import read_csv_records, write_csv_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsolidationResult:
    """Record counts by outcome and the location of the merged CSV.

    ``rows`` holds each written record's 17 fields as strings, its ``source`` (0-based index of its input path),
    its ``file``, its 1-based ``record_no`` in that file, and ``copies``, the number of valid records with its key.
    """

    quarantined: int
    superseded: int
    written: int
    location: str
    rows: DataFrame = field(repr=False)

    @property
    def read(self) -> int:
        """The total number of records read, excluding headers."""
        return self.quarantined + self.superseded + self.written


def _validate_records(records: DataFrame) -> DataFrame:
    """Add validation errors as ``faults``. Invalid records keep only their ``text``, valid ones only ``fields``."""
    typed = cast_csv_rows(records.withColumn("fields", struct(*CSV_FIELDS)))
    timestamp_error_sql = (
        "if(try_validate_utf8(fields.timestamp_utc) IS NULL, 'timestamp_utc', null)"
    )
    return typed.withColumn(
        "faults", expr(f"concat_ws(',', nullif(faults, ''), {timestamp_error_sql})")
    ).selectExpr(
        "source",
        "file",
        "position",
        "faults",
        "if(faults = '', fields, null) AS fields",
        "if(faults = '', null, make_valid_utf8(record)) AS text",
    )


def consolidate(
    spark: SparkSession,
    paths: Sequence[str],
    csv_path: str,
    quarantine: Quarantine,
    fallback_encoding: str | None = None,
) -> ConsolidationResult:
    """Overwrite the clean CSV at ``csv_path`` with one record per city and time from the files or folders in ``paths``.

    City code and timestamp are compared as strings. For duplicates, the last record from the last path is kept
    verbatim. Invalid records and those without a timestamp are quarantined. A missing path is treated as empty,
    and ``paths`` may include ``csv_path`` itself. Non-UTF-8 records, such as spreadsheet exports, are decoded
    with ``fallback_encoding`` if it is set and are otherwise invalid. The output is always UTF-8.
    """
    if not paths:
        raise ValueError("there are no files to consolidate")
    read_records = partial(read_csv_records, spark, fallback_encoding=fallback_encoding)
    sources = run_in_parallel(spark, *(partial(read_records, path) for path in paths))
    records = union_all(
        source.withColumn("source", lit(index)) for index, source in enumerate(sources)
    )
    validated, (quarantined_count,) = checkpoint_with_metrics(
        _validate_records(records), "count_if(faults <> '')"
    )
    numbered = with_group_row_number(
        validated, ["source", "file"], ["position"], "record_no"
    )
    latest_record = F.max(
        struct("source", "position", "file", "record_no", "fields")
    ).alias("last")
    valid_by_key = numbered.filter("faults = ''").groupBy(
        *(col("fields")[name] for name in READING_KEY)
    )
    deduplicated = valid_by_key.agg(latest_record, count("*").alias("copies"))
    output_df, (written_count, valid_count) = checkpoint_with_metrics(
        deduplicated.select(
            "last.fields.*", "last.source", "last.file", "last.record_no", "copies"
        ),
        "count(*)",
        "zeroifnull(sum(copies))",
    )
    if quarantined_count:
        quarantine.records.upsert(
            numbered.filter("faults <> ''").dropDuplicates(quarantine.records.key)
        )
    result = ConsolidationResult(
        quarantined_count,
        valid_count - written_count,
        written_count,
        write_csv_text(output_df, csv_path),
        output_df,
    )
    log.info("%s", result)
    return result
