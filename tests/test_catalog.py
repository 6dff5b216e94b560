"""Tests for registering the warehouse in the Spark catalog."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from aerostrata.plans.load import load_csv
from aerostrata.plans.maintenance import apply_revisions
from aerostrata.schemas import READINGS_SCHEMA, VIEW_FIELDS, VIEW_NAME
from aerostrata.sources import catalog, files
from aerostrata.sources.warehouse import ParquetWarehouse
from tests.builders import write_csv_file, make_csv_row, make_df, reading, rows


@pytest.fixture
def database():
    return f"air_{uuid.uuid4().hex}"


@pytest.fixture
def reopened(spark, folder):
    """Return a factory that opens a fresh instance of the same warehouse, as a new job would."""
    return lambda: ParquetWarehouse(spark, f"{folder}/the `team's` warehouse")


@pytest.fixture
def load(reopened, tmp_path, quarantine):
    def load_records(*records: dict, reset: bool = False) -> None:
        load_csv(
            reopened(),
            write_csv_file(tmp_path / "clean.csv", *records),
            quarantine,
            reset,
        )

    return load_records


def assert_catalog_matches_warehouse(
    session, database: str, warehouse: ParquetWarehouse
) -> None:
    stored_tables = {
        table.layout.name: table.read().drop("landing_id") for table in warehouse.tables
    }
    for name, expected_df in (
        stored_tables | {VIEW_NAME: warehouse.star().view()}
    ).items():
        actual_df = session.sql(f"SELECT * FROM {database}.{name}")
        assert (actual_df.dtypes, rows(actual_df)) == (
            expected_df.dtypes,
            rows(expected_df),
        )


def test_loads_revisions_compaction_and_reset_are_visible_to_other_sessions(
    spark, reopened, load, database
):
    other_session = spark.newSession()
    reopened().register(database)
    assert other_session.table(f"{database}.{VIEW_NAME}").columns == list(VIEW_FIELDS)
    assert [
        table.isTemporary for table in other_session.catalog.listTables(database)
    ] == [False] * 5
    assert_catalog_matches_warehouse(other_session, database, reopened())
    load(make_csv_row("2024-03-07", "A"), make_csv_row("2024-03-07", "B"))
    assert_catalog_matches_warehouse(other_session, database, reopened())
    for aqi in (4, 5):
        apply_revisions(
            reopened(),
            make_df(
                spark,
                [reading("2024-03-07", code, aqi=aqi) for code in "AC"],
                READINGS_SCHEMA,
            ),
        )
    assert rows(other_session.table(f"{database}.{VIEW_NAME}"), "abbr", "aqi") == [
        ("A", 5),
        ("B", 2),
        ("C", 5),
    ]
    for table in reopened().tables:
        table.compact()
    reopened().register(database)
    assert_catalog_matches_warehouse(other_session, database, reopened())
    load(make_csv_row("2024-03-01", "D"), reset=True)
    assert rows(other_session.table(f"{database}.{VIEW_NAME}"), "fait_id", "abbr") == [
        (1, "D")
    ]


def test_interrupted_write_is_not_visible_and_next_load_repairs_stale_catalog_entry(
    spark, reopened, load, database, stop_at
):
    reopened().register(database)
    load(make_csv_row("2024-03-07", "A"))
    facts = reopened().facts
    for module, function_name in ((files, "create_text"), (catalog, "define")):
        stop_at(module, function_name)
        with pytest.raises(InterruptedError):
            facts.insert(
                facts.read().selectExpr("* EXCEPT (heure_id)", "2L AS heure_id")
            )
        assert spark.table(f"{database}.fait_qualite_air").count() == 1
    load()
    assert spark.table(f"{database}.fait_qualite_air").count() == 2


def test_date_filter_uses_dynamic_partition_pruning(
    spark, reopened, load, database, capsys
):
    load(
        *(
            make_csv_row(f"2024-{month:02}-{day:02}")
            for month in (1, 2, 3)
            for day in range(1, 28)
        )
    )
    reopened().register(database)
    filtered_df = spark.sql(
        f"SELECT aqi FROM {database}.{VIEW_NAME} WHERE date_utc = DATE '2024-02-02'"
    )
    filtered_df.explain("formatted")
    assert (
        "dynamicpruningexpression(cast(span" in capsys.readouterr().out
        and filtered_df.count() == 1
    )


def test_register_rejects_invalid_database_name_and_does_not_overwrite_user_table(
    spark, reopened, database
):
    with pytest.raises(ValueError, match="letters"):
        reopened().register("a; DROP")
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.dim_ville")
    with pytest.raises(AnalysisException):
        reopened().register(database)
    reopened().prepare()
    assert spark.table(f"{database}.dim_ville").count() == 3
