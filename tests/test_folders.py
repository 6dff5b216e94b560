"""Tests for output partitioned by city. All names and values are synthetic."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from aerostrata.frames import checkpoint, literal_frame
from aerostrata.session import task_count
from aerostrata.sources import files, folders
from aerostrata.sources.clean_csv import CSV_OPTIONS
from aerostrata.sources.raw_zone import RawZone
from tests.builders import registry, rows, utc

CITY_CODES = [f"C{n}" for n in range(60)]


def parts(folder: str) -> dict[str, list[bytes]]:
    contents_by_partition = {}
    for part_file in sorted(Path(folder).glob("*/part-*")):
        contents_by_partition.setdefault(part_file.parent.name, []).append(
            part_file.read_bytes()
        )
    return contents_by_partition


@pytest.fixture
def raw(spark, folder):
    zone = RawZone(spark, f"{folder}/raw")
    zone.land(
        literal_frame(
            spark,
            [(f"{code}/1.json", "{}") for code in CITY_CODES],
            "doc_path string, body string",
        )
    )
    return zone


@pytest.mark.parametrize(
    ("form", "options"),
    [("csv", CSV_OPTIONS | {"maxRecordsPerFile": "5"}), ("json", {})],
)
def test_direct_task_writes_match_spark_writer_output(
    spark, folder, monkeypatch, form, options
):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        'say "a"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        "#a",
        "é\N{CLOUD}𝄞",
        "\t",
        "\0",
    ]
    partition_values = [None, "a b", "a+b", "%C3%A9*", "..~2F", "_x"]
    records = [
        (text, value, n, utc("2024-03-07"), text)
        for value in partition_values
        for n, text in enumerate(texts)
    ]
    df = literal_frame(
        spark, records, "first string, city string, n int, at timestamp, last string"
    )
    df = checkpoint(
        df.repartitionByRange(4, "city", "n").sortWithinPartitions("city", "n")
    )
    folders.write_partitioned(df, "city", f"file://{folder}/by tasks", form, options)
    monkeypatch.setattr(files, "is_mounted", lambda *_: False)
    folders.write_partitioned(df, "city", f"{folder}/by spark", form, options)
    assert len(parts(f"{folder}/by tasks")) == len(partition_values)
    assert parts(f"{folder}/by tasks") == parts(f"{folder}/by spark")


def test_retried_write_task_does_not_duplicate_rows(spark, folder, monkeypatch):
    original_write = folders._write_parts

    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise RuntimeError("lost for the test")

    monkeypatch.setattr(
        folders,
        "_write_parts",
        lambda batches, **kwargs: original_write(fail_first_attempt(batches), **kwargs),
    )
    df = spark.range(40, numPartitions=2).selectExpr("id", "string(id div 7) AS city")
    folders.write_partitioned(df, "city", f"{folder}/out", "json", {})
    assert rows(spark.read.json(f"{folder}/out"), "id", "city") == [
        (n, n // 7) for n in range(40)
    ]


def test_file_listing_task_count_does_not_grow_with_city_count(spark, raw, folder):
    sc = spark.sparkContext
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(config_key)
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", folder)
    try:
        fresh_df = raw.fresh()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows(fresh_df, "doc_path") == sorted(
        (f"{code}/1.json",) for code in CITY_CODES
    )
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(folder)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [
        task_count(spark)
    ]
    assert spark.conf.get(config_key) == original_value
