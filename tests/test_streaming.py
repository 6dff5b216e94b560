"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, greatest, least, lit, pmod, xxhash64

from aerostrata.frames import literal_frame
from aerostrata.operators.flatten import parse_archive_readings
from aerostrata.queries import streams
from aerostrata.queries.catalogue import equivalent_sql
from aerostrata.schemas import READINGS_SCHEMA
from aerostrata.sources import files
from aerostrata.sources.raw_zone import RawZone
from aerostrata.streaming.boards import FetchHealth, LatestReadings
from aerostrata.streaming.feed import LandingFeed
from aerostrata.streaming.first_versions import (
    DailyAqi,
    FeedMatches,
    SlidingParticulates,
)
from aerostrata.streaming.ingest import CleanTableStream, WarehouseStream
from aerostrata.streaming.spells import AlertSessions, FeedOutages
from tests.builders import make_document, make_entry, make_df, reading, rows, utc
from tests.comparison import assert_same_rows, run_sql

JOBS = {
    streams.stream_late_data: CleanTableStream,
    streams.stream_latest_per_city: LatestReadings,
    streams.stream_daily_aqi: DailyAqi,
    streams.stream_sliding_particulates: SlidingParticulates,
    streams.stream_alert_sessions: AlertSessions,
    streams.stream_feed_outages: FeedOutages,
    streams.stream_snapshot_hourly_match: FeedMatches,
    streams.stream_fetch_health: FetchHealth,
}


@pytest.fixture
def deliver(spark, folder):
    """Provide a function that appends a batch to the input folder and returns a stream over the whole folder."""

    def append_batch(batch_df):
        batch_df.write.mode("append").parquet(f"{folder}/inbox")
        return spark.readStream.schema(batch_df.schema).parquet(f"{folder}/inbox")

    return append_batch


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_out_of_order_data_batch_replay_and_compaction_do_not_change_result(
    spark, awkward, folder, deliver, stop_at, query
):
    source_df = (
        awkward.api_calls() if JOBS[query] is FetchHealth else awkward.readings()
    )
    first_df, second_df = (
        source_df.filter(pmod(xxhash64(*source_df.columns), 2) == bucket)
        for bucket in (0, 1)
    )
    job = JOBS[query](spark, folder)
    job.most_versions = 0
    job.catch_up(deliver(first_df))
    stream = deliver(second_df)
    stop_at(job.tables[0], "compact")
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    restarted_job = JOBS[query](spark, folder)
    restarted_job.catch_up(stream)
    assert_same_rows(
        restarted_job.result().toArrow(), run_sql(equivalent_sql(query), awkward.folder)
    )


@pytest.mark.parametrize(
    ("table", "write"), [("seen", "append"), ("derived", "upsert")]
)
def test_partially_written_batch_is_completed_on_restart(
    spark, folder, deliver, stop_at, table, write
):
    job = DailyAqi(spark, folder)
    stream = deliver(
        make_df(
            spark,
            [reading("2024-03-07 01:00", aqi=5), reading("2024-03-07 02:00")],
            READINGS_SCHEMA,
        )
    )
    stop_at(getattr(job, table), write)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    job.catch_up(
        deliver(make_df(spark, [reading("2024-03-07 03:00")], READINGS_SCHEMA))
    )
    assert rows(job.result(), "row_count", "mean_aqi", "bad_day") == [(3, 3.0, True)]


def test_late_reading_merges_alert_sessions_and_counts_once_after_restart(
    spark, folder, deliver, stop_at
):
    job = AlertSessions(spark, folder)
    high_aqi_readings = [
        reading("2024-03-06 23:00", aqi=4),
        reading("2024-03-07 02:00", aqi=5),
        reading("2024-03-07 00:30", aqi=4),
    ]
    job.catch_up(deliver(make_df(spark, high_aqi_readings[:2], READINGS_SCHEMA)))
    assert len(rows(job.result())) == 2
    stream = deliver(make_df(spark, high_aqi_readings[1:], READINGS_SCHEMA))
    stop_at(job.log, "append")
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    job.catch_up(stream)
    assert rows(job.result()) == [
        ("AAA", utc("2024-03-06 23:00"), utc("2024-03-07 02:00"), 3, 5)
    ]


@pytest.mark.parametrize(
    "query", [streams.stream_alert_sessions, streams.stream_feed_outages]
)
def test_sessions_and_outages_match_sql_with_out_of_order_daily_batches(
    spark, awkward, folder, query
):
    job = JOBS[query](spark, folder)
    readings_df = awkward.readings()
    day = expr(f"unix_seconds({job.reads[1]}) div 86400 - unix_date(DATE '2024-02-28')")
    for batch_id, batch_day in enumerate([0, 1, 3, 5, 2, 4]):
        job.absorb(
            job.prepare(
                readings_df.filter(least(greatest(day, lit(0)), lit(5)) == batch_day)
            ),
            batch_id,
        )
    assert_same_rows(
        job.result().toArrow(), run_sql(equivalent_sql(query), awkward.folder)
    )


def test_outage_stays_open_until_city_feed_resumes(spark, folder, deliver):
    job = FeedOutages(spark, folder)
    stream = deliver(
        make_df(
            spark,
            [reading("2024-03-07 00:00"), reading("2024-03-07 03:00:01", None)],
            READINGS_SCHEMA,
        )
    )
    streaming_query = job.start(stream, every="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert rows(job.result(), "resumed_at", "silent_seconds") == [(None, 10_801)]
        deliver(make_df(spark, [reading("2024-03-07 05:00")], READINGS_SCHEMA))
        streaming_query.processAllAvailable()
        assert rows(job.result(), "resumed_at", "silent_seconds") == [
            (utc("2024-03-07 05:00"), 18_000)
        ]
    finally:
        streaming_query.stop()


def test_warehouse_stream_loads_landed_documents_and_keeps_first_version(
    spark, folder, stop_at
):
    raw = RawZone(spark, f"{folder}/raw")
    job = WarehouseStream(spark, f"{folder}/job")
    feed = LandingFeed(raw, f"{folder}/feed")

    def land_documents(*documents):
        raw.land(literal_frame(spark, documents, "doc_path string, body string"))

    job.catch_up(feed.stream())
    # The second file is deliberately truncated.
    land_documents(
        (
            "A/1.json",
            make_document(
                "A",
                make_entry("2024-03-07 13:00", 5),
                make_entry("2024-03-07 14:00", None),
            ),
        ),
        ("A/2.json", "{"),
    )
    stop_at(job.warehouse.facts, "insert")
    with pytest.raises(StreamingQueryException):
        job.catch_up(feed.stream())
    raw.compact()
    land_documents(
        (
            "A/1.json",
            make_document(
                "A",
                make_entry("2024-03-07 13:00", 4),
                make_entry("1999-01-01 00:00", 1),
            ),
        )
    )
    job.catch_up(feed.stream())
    assert rows(job.result(), "heure_utc", "aqi", "landing_id") == [
        ("00:00", 1, 3),
        ("13:00", 5, 1),
    ]
    assert rows(job.quarantine.files.read(), "doc_path", "body") == [("A/2.json", "{")]
    assert rows(job.quarantine.readings.read(), "pos", "reason") == [
        (1, "not_loadable")
    ]


def test_latest_readings_include_externally_written_raw_files(spark, tmp_path):
    (tmp_path / "raw/A").mkdir(parents=True)
    (tmp_path / "raw/A/A_1.json").write_text(
        make_document("A", make_entry("2024-03-07 13:00", 5))
    )
    job = LatestReadings(spark, f"{tmp_path}/job")
    job.catch_up(
        parse_archive_readings(
            LandingFeed(RawZone(spark, f"{tmp_path}/raw"), f"{tmp_path}/feed").stream()
        )
    )
    assert rows(job.result(), "abbr", "aqi") == [("A", 5)]


@pytest.fixture
def raw(spark, folder):
    return RawZone(spark, f"{folder}/raw")


@pytest.fixture
def feed(raw, folder):
    return LandingFeed(raw, f"{folder}/feed")


@pytest.fixture
def land(spark, raw):
    def land_document(hour: int) -> None:
        body = make_document("A", make_entry(f"2024-03-07 0{hour}:00"))
        raw.land(
            literal_frame(
                spark, [(f"A/{hour}.json", body)], "doc_path string, body string"
            )
        )

    return land_document


def collect_streamed_paths(stream, checkpoint_dir: str) -> list[str]:
    """Process all available data in the stream and return the sorted document paths."""
    paths = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: paths.extend(path for (path,) in rows(batch_df, "doc_path"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    return sorted(paths)


def test_write_is_streamed_if_and_only_if_committed(raw, feed, land, folder, stop_at):
    stop_at(files, "create_text")
    with pytest.raises(InterruptedError):
        land(1)
    assert collect_streamed_paths(feed.stream(), f"{folder}/progress") == []
    land(2)
    assert collect_streamed_paths(feed.stream(), f"{folder}/progress") == ["A/2.json"]
    assert rows(raw.landings(), "doc_path") == [("A/2.json",)]


def test_new_stream_reads_compacted_history_once_across_compactions(
    raw, feed, land, tmp_path
):
    land(1)
    (tmp_path / "raw/A").mkdir()
    (tmp_path / "raw/A/loose.json").write_text("{}")
    raw.compact()
    for hour, expected in (
        (2, ["A/1.json", "A/2.json", "A/loose.json"]),
        (3, ["A/3.json"]),
    ):
        land(hour)
        assert collect_streamed_paths(feed.stream(), f"{tmp_path}/progress") == expected
        raw.compact()


def test_stream_resumes_after_initial_archive_is_deleted(raw, feed, land, tmp_path):
    land(1)
    raw.compact()
    first_archive = raw.versions.current()
    assert collect_streamed_paths(feed.stream(), f"{tmp_path}/progress") == ["A/1.json"]
    land(2)
    raw.compact()
    shutil.rmtree(first_archive)
    assert collect_streamed_paths(feed.stream(), f"{tmp_path}/progress") == ["A/2.json"]


def test_stream_loads_compacted_history_and_quarantines_zero_byte_files(
    spark, raw, land, tmp_path
):
    land(1)
    raw.compact()
    (tmp_path / "raw/A").mkdir()
    (tmp_path / "raw/A/blank.json").touch()
    job = WarehouseStream(spark, f"{tmp_path}/job")
    job.follow(raw).awaitTermination()
    assert rows(job.result(), "heure_utc", "landing_id") == [("01:00", 1)]
    assert rows(job.quarantine.files.read(), "doc_path", "verdict") == [
        ("A/blank.json", "unreadable")
    ]
