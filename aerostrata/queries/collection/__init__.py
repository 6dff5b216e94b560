"""Collection runs that replay recorded API calls instead of using the network."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.analytics import feeds
from aerostrata.frames import checkpoint
from aerostrata.functions.documents import (
    entry_count,
    envelope_fields,
    list_length,
    parse_document,
)
from aerostrata.operators.flatten import with_verdict
from aerostrata.plans.repair import backfill_gaps
from aerostrata.session import new_work_folder
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.raw_zone import RawZone

# Timestamps of the recorded runs.
SNAPSHOT_AT = datetime(2024, 3, 8, 0, 0, 2, tzinfo=UTC)
HOURLY_AT = datetime(2024, 3, 7, 23, 37, 12, tzinfo=UTC)
AS_OF = date(2024, 3, 8)


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise successful, recovered and failed requests and total backoff time per endpoint and location.

    ``recovered`` counts the successes that needed a second or third attempt. A failed request uses all
    three attempts and both backoff delays; a fourth call is ignored.
    """
    return feeds.retry_summary(Dataset(spark, data_dir).api_calls())


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successes and failures of each collection run to help identify provider outages.

    A run covers one endpoint and one requested range across all locations. ``attempts`` is the total
    across its requests.
    """
    return feeds.run_summary(Dataset(spark, data_dir).api_calls())
