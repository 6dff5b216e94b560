"""Backfill gaps in each city's hourly time series."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from aerostrata.analytics.feeds import missing_hour_ranges
from aerostrata.frames import checkpoint, checkpoint_with_metrics
from aerostrata.functions.documents import parse_document
from aerostrata.functions.times import HOUR
from aerostrata.plans.collect import Collector

log = logging.getLogger(__name__)

GAP_STATUSES = ("closed", "partial", "open", "failed", "unregistered")

_FILLS_MISSING_HOUR_SQL = f"dt % {HOUR} = 0 AND dt BETWEEN unix_seconds(first_missing) AND unix_seconds(last_missing)"
_GAP_STATUS_SQL = """
    CASE WHEN registered IS NULL THEN 'unregistered'
         WHEN doc_path IS NULL THEN 'failed'
         WHEN filled_hours = hours THEN 'closed'
         WHEN filled_hours = 0 THEN 'open'
         ELSE 'partial' END AS status"""


class GapRepairResult(NamedTuple):
    """Gap counts by status, and a DataFrame with one row per gap."""

    counts: dict[str, int]
    holes: DataFrame


def backfill_gaps(collector: Collector, readings: DataFrame) -> GapRepairResult:
    """Request data for every gap in the hourly ``readings``, land the responses, and report each gap's coverage.

    Each gap is evaluated against its own response file only. If that file has already landed, e.g. after an
    interrupted run, no request is made and ``attempts`` is 0.
    """
    gaps = checkpoint(missing_hour_ranges(readings))
    outcomes = collector.fill(gaps).outcomes
    timestamps = parse_document("body")["entries"]["dt"].alias("times")
    files = collector.raw.files(among=outcomes).select("doc_path", timestamps)
    responses = outcomes.join(files, "doc_path", "left").selectExpr(
        "abbr",
        "range_start AS first_missing",
        "attempts",
        "if(status = 'failed', null, doc_path) AS doc_path",
        "times",
    )
    filled_hours_sql = f"bigint(zeroifnull(array_size(array_distinct(filter(times, dt -> {_FILLS_MISSING_HOUR_SQL}))))) AS filled_hours"
    classified_gaps = (
        gaps.join(responses, ["abbr", "first_missing"], "left")
        .join(
            collector.registry.selectExpr("abbr", "true AS registered"), "abbr", "left"
        )
        .selectExpr("*", filled_hours_sql)
        .selectExpr(
            *gaps.columns,
            _GAP_STATUS_SQL,
            "zeroifnull(attempts) AS attempts",
            "filled_hours",
            "doc_path",
        )
    )
    classified_gaps, counts = checkpoint_with_metrics(
        classified_gaps, *(f"count_if(status = '{status}')" for status in GAP_STATUSES)
    )
    result = GapRepairResult(
        dict(zip(GAP_STATUSES, counts, strict=True)), classified_gaps
    )
    log.info("holes by status: %s", result.counts)
    return result
