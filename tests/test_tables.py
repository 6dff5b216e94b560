"""Tests for reading versioned tables after each type of write, including failed writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from aerostrata.frames import literal_frame
from aerostrata.sources import files
from aerostrata.sources.table import Table
from tests.builders import rows

SCHEMA = "name string, day bigint, value int"


@pytest.fixture
def table(spark, folder):
    return Table(spark, f"{folder}/table", SCHEMA, ["name", "day"], day="day")


@pytest.fixture
def values(spark):
    return lambda *records: literal_frame(spark, records, SCHEMA)


def test_upsert_updates_and_deletes_by_key_before_and_after_compaction(table, values):
    table.append(values(("a", 1, 1), ("b", 1, 1), (None, 100, 1)))
    table.upsert(values(("a", 1, 2), ("c", -1, 2), (None, 100, 2)))
    snapshot_df = table.read()
    table.upsert(
        values(("a", 1, None)), removed=values(("b", 1, None), ("c", -1, None))
    )
    assert rows(table.read()) == [(None, 100, 2), ("a", 1, None)]
    assert table.compact() and not table.compact()
    assert rows(table.read()) == [(None, 100, 2), ("a", 1, None)]
    assert rows(snapshot_df) == [(None, 100, 2), ("a", 1, 2), ("b", 1, 1), ("c", -1, 2)]


def test_compaction_does_not_rewrite_unchanged_partitions_or_mark_them_obsolete(
    table, values
):
    def get_input_files(day: int) -> set[str]:
        return {
            path for (path,) in rows(table.read([day]).selectExpr("input_file_name()"))
        }

    table.append(values(("a", 1, 1), ("a", 100, 1), ("a", 200, 1)))
    table.compact(beyond=0)
    unchanged_files = get_input_files(1)
    for value in (2, 3):
        table.upsert(values(("a", 100, value)), removed=values(("a", 200, None)))
        assert table.compact() and get_input_files(1) == unchanged_files
        assert rows(table.read()) == [("a", 1, 1), ("a", 100, value)]
    assert [path.name for path in Path(table.versions.current()).glob("span=*")] == [
        "span=3"
    ]
    obsolete_paths = [Path(path) for path in table.versions.obsolete()]
    live_files = [
        file
        for file in Path(table.versions.path).rglob("*.parquet")
        if not {*file.parents} & {*obsolete_paths}
    ]
    assert {
        file.as_uri().replace("%3D", "=") for file in live_files
    } == unchanged_files | get_input_files(100)


def test_read_returns_only_requested_days(spark, table, values, folder):
    table.append(values(*(("a", day, 0) for day in (-1, 0, 31, 32, 33, 500))))
    assert rows(table.read([-1, 32]), "day") == [(-1,), (32,)]
    assert rows(table.read(range(31, 34)), "day") == [(31,), (32,), (33,)]
    assert rows(table.read([])) == []
    date_table = Table(spark, f"{folder}/dated", "day date", day="day")
    days = [date(1969, 12, 31), date(2024, 2, 29)]
    date_table.append(literal_frame(spark, zip([*days, date(2024, 3, 1)]), "day date"))
    assert rows(date_table.read(days)) == list(zip(days))


def test_failed_write_is_not_visible_and_obsolete_versions_are_retained(table, values):
    table.replace(values(("a", 1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr(
                "name", "day", "int(raise_error('failed for the test')) AS value"
            )
        )
    assert rows(table.read()) == [("a", 1, 1)]
    table.replace(values(("b", 1, 1)))
    assert rows(table.read()) == [("b", 1, 1)]
    assert [Path(path).name for path in table.versions.obsolete()] == [
        "_1.replace",
        "version=1",
        "version=2",
    ]
    assert all(Path(path).exists() for path in table.versions.obsolete())


def test_versions_are_sorted_numerically(table, values):
    Path(table.versions.path).mkdir()
    for version in range(1, 10_000):
        Path(table.versions.path, f"_{version}.clear").write_text("{}")
    table.append(values(("a", 1, 1)))
    assert table.versions.live() == [(9999, "clear"), (10_000, "append")] and rows(
        table.read()
    ) == [("a", 1, 1)]


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = [" a,b", "c}", "{d, e"]
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, f"{tmp_path}/absent")
        == []
    )
    for name in names:
        (tmp_path / name).touch()
    assert files.list_names(spark, str(tmp_path)) == names


def test_writes_to_working_copy_do_not_modify_source(spark, table, values, folder):
    values(("a", 1, 1)).write.parquet(f"{folder}/source")
    table.start_from(f"{folder}/source")
    table.upsert(values(("a", 1, 2)))
    assert rows(table.read()) == [("a", 1, 2)]
    table.clear()
    assert rows(table.read()) == []
    assert rows(spark.read.parquet(f"{folder}/source")) == [("a", 1, 1)]
