"""Streaming jobs, each run by replaying an archive in arrival order over several micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aerostrata.frames import estimated_bytes
from aerostrata.session import new_work_folder
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.replay import replay_snapshots
from aerostrata.streaming.boards import FetchHealth, LatestReadings
from aerostrata.streaming.feed import MAX_BATCH_BYTES
from aerostrata.streaming.first_versions import (
    DailyAqi,
    FeedMatches,
    SlidingParticulates,
)
from aerostrata.streaming.ingest import CleanTableStream, WarehouseStream
from aerostrata.streaming.job import StreamJob
from aerostrata.streaming.spells import AlertSessions, FeedOutages
from aerostrata.streaming.watch import CleanTableWatcher

# Times at which the raw folder is polled, before a final poll that covers all files.
CHECK_TIMES = (datetime(2024, 3, 6, 6, tzinfo=UTC), datetime(2024, 3, 8, tzinfo=UTC))


def _replay(
    job_class: type[StreamJob], archive_df: DataFrame, arrival_col: str = "landed_at"
) -> DataFrame:
    spark = archive_df.sparkSession
    return job_class(spark, new_work_folder(spark, "stream")).replay(
        archive_df, arrival_col
    )


def stream_raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed documents into a new warehouse and return its facts.

    Each fact comes from the first landing for its city and minute, identified by ``landing_id``. Unlike the
    hourly rebuild, each batch reads only new documents. Even a small archive is split into several batches.
    """
    dataset = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "stream")
    job = WarehouseStream(spark, folder)
    batch_bytes = min(estimated_bytes(dataset.landings()) // 2 + 1, MAX_BATCH_BYTES)
    job.follow(
        dataset.raw_zone_copy(f"{folder}/raw"), batch_bytes=batch_bytes
    ).awaitTermination()
    return job.result()


def watch_raw_folder(
    spark: SparkSession, data_dir: str, checks_at: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Poll the raw folder's state before each of ``checks_at``, then its current state, and return the change log.

    Returns one row per poll and clean row 'inserted', 'updated' or 'deleted'. Overwriting a file retracts its old
    entries, even if the new file is unreadable. Applying all changes in order is equivalent to a full rebuild.
    """
    folder = new_work_folder(spark, "watch")
    raw_zone = RawZone(spark, f"{folder}/raw")
    raw_zone.start_from(f"{folder}/landed")
    watcher = CleanTableWatcher(raw_zone, folder)
    for _ in replay_snapshots(
        Dataset(spark, data_dir).landings(), "landed_at", checks_at, f"{folder}/landed"
    ):
        watcher.check()
    return watcher.changes()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the clean table, applying late-arriving readings and revisions.

    Returns one row per city and second with the version retained by deduplication, plus the AQI and
    landing time of the first version seen. ``revised`` indicates whether the two differ.
    """
    return _replay(CleanTableStream, Dataset(spark, data_dir).readings())


def stream_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a table of each city's latest reading.

    A late-arriving older reading never overwrites a newer one, but a revision of the latest reading does.
    """
    return _replay(LatestReadings, Dataset(spark, data_dir).readings())


def stream_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return each city's daily mean AQI.

    Only the first version of a reading is included, however late it arrives. ``bad_day`` flags a mean
    of at least 3.
    """
    return _replay(DailyAqi, Dataset(spark, data_dir).readings())


def stream_sliding_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return each city's mean PM2.5 over 24-hour sliding windows.

    The slide interval is six hours, so each reading falls in four windows. Only its first version is
    included, and only if the value is non-null and non-negative.
    """
    return _replay(SlidingParticulates, Dataset(spark, data_dir).readings())


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each city's poor air quality readings and return one alert per session.

    Readings at AQI 4 or higher share a session while they are at most 90 minutes apart. A late reading
    can merge two sessions, in which case the merged alert replaces both.
    """
    return _replay(AlertSessions, Dataset(spark, data_dir).readings())


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each city's feed stopped and resumed, and return the outages.

    An outage is more than three hours without a landing. An ongoing outage has a null ``resumed_at``
    and is measured up to the latest landing across all cities.
    """
    return _replay(FeedOutages, Dataset(spark, data_dir).readings())


def stream_snapshot_hourly_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join the real-time and hourly feeds and return the matched pairs.

    Returns one row per snapshot and hourly reading for the same city at most 30 minutes apart, in
    either order. ``agree`` indicates whether their AQI levels are equal.
    """
    return _replay(FeedMatches, Dataset(spark, data_dir).readings())


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return hourly error, throttling and latency metrics for the provider API.

    Returns one row per endpoint and hour. Calls without a status are counted as ``no_answer``, and
    HTTP 429 responses as ``throttled``.
    """
    return _replay(FetchHealth, Dataset(spark, data_dir).api_calls(), "called_at")
