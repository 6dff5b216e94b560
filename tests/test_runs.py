"""End-to-end CLI tests that invoke commands as a scheduler would. The recorded API calls are synthetic."""

import json
from pathlib import Path

import pytest

from aerostrata import schemas
from aerostrata.cli import main
from aerostrata.queries.quality import reconcile_warehouse
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.warehouse import ParquetWarehouse
from tests.builders import (
    write_csv_file,
    make_csv_row,
    make_entry,
    make_df,
    registry,
    rows,
    utc,
)

HOUR_ARGS = ("--hour", "2024-03-07T23:30")


@pytest.fixture
def root(folder):
    return f"{folder}/site"


@pytest.fixture
def run(spark, folder, root):
    """Return a CLI runner for two cities, only one of which has recorded API responses."""
    responses = {
        ("history", "2024-03-07 23:00", "2024-03-08"): [
            make_entry("2024-03-07 23:00", 4),
            make_entry("2024-03-08", 5),
        ],
        ("history", "2024-03-01", "2024-03-07 23:59:59"): [
            make_entry("2024-03-01", 1),
            make_entry("2024-03-07 23:00", 3),
        ],
        ("current", "2024-03-08 00:10", "2024-03-08 00:10"): [
            make_entry("2024-03-08 00:10", 2)
        ],
    }
    calls = [
        {
            "call_id": n,
            "endpoint": endpoint,
            "range_start": utc(start),
            "range_end": utc(end),
        }
        | {
            "lat": 0.0,
            "lon": 2.0,
            "http_status": 200,
            "body": json.dumps({"list": entries}),
        }
        for n, ((endpoint, start, end), entries) in enumerate(responses.items())
    ]
    make_df(spark, calls, schemas.API_CALLS_SCHEMA).write.parquet(f"{folder}/calls")
    registry(spark, "A", "B").write.parquet(f"{folder}/cities")
    common_args = [
        "--registry",
        f"{folder}/cities",
        "--recorded-calls",
        f"{folder}/calls",
        "--retry-delay",
        "0",
    ]
    return lambda command, *options: main([command, root, *common_args, *options])


@pytest.fixture
def levels(spark, root):
    return lambda: [
        aqi
        for _, aqi in rows(
            ParquetWarehouse(spark, f"{root}/warehouse").facts.read(), "fait_id", "aqi"
        )
    ]


def test_snapshot_generates_reports_and_reports_only_writes_nothing_else(
    run, root, levels, capsys
):
    run("snapshot", "--at", "2024-03-08T00:10")
    assert levels() == [2] and "City A" in capsys.readouterr().out
    paths_before = set(Path(root).rglob("*"))
    run("snapshot", "--reports-only")
    assert {
        path.relative_to(root).parts[0]
        for path in set(Path(root).rglob("*")) - paths_before
    } == {"reports"}


def test_bootstrap_rerun_loads_nothing_and_compact_lists_obsolete_versions(
    run, root, levels, capsys
):
    for synced in (True, False):
        run("bootstrap", "--as-of", "2024-03-08", "--months", "2")
        assert f"synced={synced}" in capsys.readouterr().out
    run("compact")
    obsolete_paths = capsys.readouterr().out.split()
    assert {f"{root}/clean/version=1", f"{root}/raw/_landings/version=1"} <= set(
        obsolete_paths
    )
    assert f"{root}/clean/version=2" not in obsolete_paths and levels() == [1, 3]


@pytest.mark.parametrize("content", ["cut short on purpose", ""])
def test_backfill_skips_corrupt_month_and_refetch_repairs_it(
    run, root, levels, capsys, content
):
    Path(root, "raw/A").mkdir(parents=True)
    Path(root, "raw/A/A_history_20240301_20240307.json").write_text(content)
    run("backfill", "--as-of", "2024-03-08", "--months", "1")
    assert "succeeded=0, failed=1, skipped=1" in capsys.readouterr().out
    assert [run(command) for command in ("clean", "refetch", "clean", "sync")] == [
        0
    ] * 4
    assert levels() == [1, 3]


def test_existing_facts_are_updated_only_by_revise(run, levels):
    run("hourly", *HOUR_ARGS)
    run("bootstrap", "--as-of", "2024-03-08", "--months", "1")
    assert levels() == [4, 5, 1]
    run("revise")
    assert levels() == [3, 5, 1]


def test_outputs_prints_current_version_paths(run, root, capsys):
    for command in ("clean", "clean", "export", "outputs"):
        run(command)
    assert capsys.readouterr().out.endswith(
        f"clean: {root}/clean/version=2\nexports: {root}/exports/version=1\n"
    )


def test_watch_and_identify_process_collected_documents(run, capsys):
    assert [run("collect", *HOUR_ARGS), run("watch"), run("identify")] == [0] * 3
    stdout = capsys.readouterr().out
    assert (
        "check_no=1, files=1, inserted=2" in stdout
        and "exported=2, unmatched=0" in stdout
    )


def test_extract_writes_all_query_input_tables(spark, run, folder):
    run("backfill", "--as-of", "2024-03-08", "--months", "1")
    run("collect", "--at", "2024-03-08T00:10")
    run("hourly", *HOUR_ARGS)
    run("extract", f"{folder}/tables")
    dataset = Dataset(spark, f"{folder}/tables")
    doc_kinds = rows(dataset.readings(), "aqi", "doc_kind")
    assert doc_kinds == [
        (1, "backfill"),
        (2, "snapshot"),
        (3, "backfill"),
        (4, "hourly"),
        (5, "hourly"),
    ]
    assert rows(dataset.deliveries(), "row_no", "aqi") == [
        (1, "1"),
        (2, "3"),
        (3, "5"),
        (4, "2"),
    ]
    assert [
        df.count()
        for df in (dataset.registry(), dataset.api_calls(), dataset.landings())
    ] == [2, 0, 3]
    assert rows(reconcile_warehouse(spark, dataset.folder).groupBy().sum()) == [
        (4, 0, 0, 0)
    ]


def test_user_errors_are_logged_and_return_nonzero_exit_code(run, tmp_path, caplog):
    duplicates_csv = write_csv_file(
        tmp_path / "twice.csv", *[make_csv_row("2024-03-07")] * 2
    )
    assert [
        run("load"),
        run("load", "--strict", "--csv", duplicates_csv),
        run("backfill", "--city", "Z"),
    ] == [1, 1, 1]
    assert all(
        message in caplog.text
        for message in ("there is no CSV", "1 duplicate facts", "no city has the code")
    )


def test_missing_access_key_returns_nonzero_exit_code(spark, root, monkeypatch):
    monkeypatch.delenv("AEROSTRATA_ACCESS_KEY", raising=False)
    assert main(["hourly", root]) == 1 and not Path(root).exists()


def test_queries_are_listed_and_run_by_name(spark, awkward, folder, capsys):
    assert main(["queries"]) == 0 and "worst_days: The ten" in capsys.readouterr().out
    assert (
        main(
            ["query", "audit_warehouse", awkward.folder, "--output", f"{folder}/audit"]
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/audit").count() == 9
