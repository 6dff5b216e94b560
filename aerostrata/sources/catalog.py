"""Spark catalog registration for a Parquet warehouse.

Each table is a permanent view over its live files. An external table is unsuitable: it would expose superseded
and uncommitted writes, other sessions would cache a stale file listing, and SQL could overwrite it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aerostrata.schemas import VIEW_FIELDS
from aerostrata.sources import files
from aerostrata.sources.table import SPAN_DAYS, Table


def _parquet_table_ref(spark: SparkSession, path: str) -> str:
    return f"parquet.`{files.qualified_path(spark, path).replace('`', '``')}`"


def empty_query(schema: str) -> str:
    """Build a SELECT statement that returns no rows and has the same columns as :func:`rows_query`."""
    return f"SELECT row.* FROM (SELECT CAST(null AS struct<{schema}, span bigint>) AS row) WHERE false"


def rows_query(table: Table, schema: str) -> str:
    """Build a SELECT statement for the ``schema`` columns and ``span`` date partition of a non-empty table.

    Only supports tables whose upserts replace rows without deleting any, such as the star schema tables.
    """
    spark = table.spark
    live_versions = table.versions.live()
    fields = StructType.fromDDL(schema)
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    key = ", ".join(table.key)
    table_ref = _parquet_table_ref(spark, table.versions.path)
    stored_span, derived_span = (
        ("span", f"floor({table.day} / {SPAN_DAYS})") if table.day else ("0", "0")
    )

    def format_versions(*kinds: str) -> str:
        return ", ".join(
            str(version.number) for version in live_versions if version.kind in kinds
        )

    sources = [
        table.versions.note(version)["source"]
        for version in live_versions
        if version.kind == "link"
    ]
    selects = [
        f"SELECT {columns}, {derived_span} AS span FROM {_parquet_table_ref(spark, source)}"
        for source in sources
    ]
    if base_versions := format_versions("replace", "append"):
        selects.append(
            f"SELECT {columns}, {stored_span} AS span FROM {table_ref} WHERE version IN ({base_versions})"
        )
    if not (upsert_versions := format_versions("upsert")):
        return " UNION ALL ".join(selects)
    version_rank = f"row_number() OVER (PARTITION BY {key} ORDER BY version DESC)"
    from_upserts = f"FROM {table_ref} WHERE version IN ({upsert_versions})"
    return f"""
        SELECT {columns}, span FROM ({" UNION ALL ".join(selects)}) LEFT ANTI JOIN (SELECT {key} {from_upserts}) USING ({key})
        UNION ALL
        SELECT {columns}, {stored_span} FROM (SELECT *, {version_rank} AS age {from_upserts}) WHERE age = 1"""


def view_query(facts: str, database: str) -> str:
    """Build the denormalised view's SQL over the ``facts`` query.

    Joining on ``span`` enables partition pruning for date filters.
    """
    return f"""
        SELECT /*+ BROADCAST(dates, times) */ {", ".join(VIEW_FIELDS)}
        FROM ({facts}) facts
        JOIN `{database}`.dim_date dates
            ON facts.date_id = dates.date_id AND facts.span = floor(dates.date_id / {SPAN_DAYS})
        JOIN `{database}`.dim_heure times USING (heure_id)
        JOIN `{database}`.dim_ville USING (ville_id)"""


def define(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create a view for ``query``, or update it if its definition has changed.

    An existing table with the same name causes an error and is left intact.
    """
    full_name = f"`{database}`.{name}"
    query = query.strip()
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(full_name):
        spark.sql(f"CREATE VIEW {full_name} AS {query}")
    elif (
        not spark.sql(f"SHOW CREATE TABLE {full_name}")
        .first()[0]
        .rstrip()
        .endswith(query)
    ):
        # Unlike CREATE OR REPLACE, ALTER VIEW preserves grants and keeps the view available throughout.
        spark.sql(f"ALTER VIEW {full_name} AS {query}")
