"""Queries that load successive versions of the clean CSV using each load mode."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from aerostrata.frames import checkpoint, literal_frame, union_all
from aerostrata.plans.load import (
    Conflicts,
    Delivery,
    LoadRefused,
    LoadReport,
    load_csv,
    load_delivery,
    load_strict,
)
from aerostrata.plans.quarantine import Quarantine
from aerostrata.plans.site import Site
from aerostrata.schemas import MEASURES, MINUTE_KEY, VIEW_NAME
from aerostrata.session import run_in_parallel, new_work_folder
from aerostrata.sources import replay
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.warehouse import FACTS, TABLE_SPECS, ParquetWarehouse, Warehouse

_TABLE_LOAD_SCHEMA = "table_name string, offered bigint, inserted bigint, total bigint"


def _read_deliveries(dataset: Dataset, site: Site) -> dict[int, Delivery]:
    """Write each delivery as a CSV, read and cast them in parallel, and return them oldest first."""
    paths = replay.write_csv_files(dataset.deliveries(), site.clean_csv)
    deliveries = run_in_parallel(
        dataset.spark,
        *(partial(Delivery.read, dataset.spark, path) for path in paths.values()),
    )
    return dict(zip(paths, deliveries, strict=True))


def _load_deliveries(
    dataset: Dataset, site: Site, warehouse: Warehouse
) -> dict[int, LoadReport]:
    quarantine = Quarantine(dataset.spark, site.quarantine)
    deliveries = _read_deliveries(dataset, site)
    return {
        delivery_id: load_delivery(warehouse, delivery, quarantine)
        for delivery_id, delivery in deliveries.items()
    }


def _summarize_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    df = spark.table(f"{database}.{name}")
    aqi_sql, date_sql = (
        column if column in df.columns else "null" for column in ("aqi", "date_utc")
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"sum(bigint({aqi_sql})) AS aqi_sum",
        f"min(date({date_sql})) AS first_date",
        f"max(date({date_sql})) AS last_date",
    )


def load_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery into a copy of the warehouse, and return all facts with their source delivery.

    The first fact loaded for a city and minute is kept even if a revision arrives, so loads are
    idempotent. ``loaded_by`` is null for pre-existing facts.
    """
    dataset = Dataset(spark, data_dir)
    site = Site(new_work_folder(spark, "load"))
    warehouse = dataset.warehouse_copy(site.warehouse)
    loaded_by = lit(None).cast("int")
    last_id = warehouse.facts.extent().last_id
    # Fact ids are sequential across loads, so each delivery maps to a contiguous id range.
    for delivery_id, report in _load_deliveries(dataset, site, warehouse).items():
        loaded_by = when(col("fait_id") > last_id, delivery_id).otherwise(loaded_by)
        last_id += report.facts.inserted
    return (
        warehouse.star()
        .named_facts("ville")
        .select(*MINUTE_KEY, *MEASURES, "ville", loaded_by.alias("loaded_by"))
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery into a copy of the warehouse, and return per-table load metrics.

    ``offered`` counts distinct keys for a dimension and valid rows for the fact table. ``total`` is the
    table's row count after the load.
    """
    dataset = Dataset(spark, data_dir)
    site = Site(new_work_folder(spark, "load"))
    csv_path = replay.write_latest_csv(dataset.deliveries(), site.clean_csv)
    report = load_csv(
        dataset.warehouse_copy(site.warehouse),
        csv_path,
        Quarantine(spark, site.quarantine),
    )
    return literal_frame(spark, report, _TABLE_LOAD_SCHEMA)


def load_warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the warehouse, reload it from the latest delivery, and return its facts.

    This is how revisions take effect in an insert-only warehouse. Dimension ids are assigned from 1 in key order.
    Nothing is truncated if the delivery has no valid rows.
    """
    dataset = Dataset(spark, data_dir)
    site = Site(new_work_folder(spark, "reset"))
    warehouse = dataset.warehouse_copy(site.warehouse)
    csv_path = replay.write_latest_csv(dataset.deliveries(), site.clean_csv)
    load_csv(warehouse, csv_path, Quarantine(spark, site.quarantine), reset=True)
    facts = warehouse.star().named_facts("ville")
    return facts.select(
        "ville_id", "date_id", "heure_id", "ville", *MINUTE_KEY, *MEASURES
    )


def load_warehouse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load of every delivery into a new warehouse, and return the outcome of each.

    An invalid row, a duplicate fact key, or an existing city, date or time rejects the whole delivery,
    and nothing is written. Returns one row per delivery with counts by conflict type.
    """
    site = Site(new_work_folder(spark, "strict"))
    warehouse = ParquetWarehouse(spark, site.warehouse)
    results = []
    for delivery_id, delivery in _read_deliveries(
        Dataset(spark, data_dir), site
    ).items():
        try:
            outcome = (
                "loaded",
                load_strict(warehouse, delivery).facts.offered,
                *Conflicts(),
            )
        except LoadRefused as error:
            outcome = ("refused", error.offered, *error.conflicts)
        results.append((delivery_id, *outcome, warehouse.facts.row_count()))
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("offered", *Conflicts._fields, "facts_after")
    )
    return literal_frame(spark, results, f"delivery int, status string, {counts_ddl}")


def catalog_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a copy of the warehouse in the catalog, load and reset it, and return table statistics at each stage.

    Returns one row per table or view and stage: 'stored', 'loaded' with the oldest delivery, and 'reset' to the latest.
    Tables are registered only once. A statistic is null if the table lacks the source column or has no rows.
    """
    dataset = Dataset(spark, data_dir)
    site = Site(new_work_folder(spark, "catalog"))
    database = f"air_{uuid.uuid4().hex}"
    warehouse = dataset.warehouse_copy(site.warehouse)
    quarantine = Quarantine(spark, site.quarantine)
    warehouse.register(database)
    paths = list(
        replay.write_csv_files(dataset.deliveries(), site.clean_csv).values()
    ) or [site.clean_csv]

    def collect_stats(stage: str) -> list[tuple]:
        table_names = (*(spec.name for spec in TABLE_SPECS), VIEW_NAME)
        return [
            (stage, *row)
            for row in union_all(
                _summarize_table(spark, database, name) for name in table_names
            ).collect()
        ]

    stats = collect_stats("stored")
    load_csv(warehouse, paths[0], quarantine)
    stats += collect_stats("loaded")
    load_csv(warehouse, paths[-1], quarantine, reset=True)
    schema = "stage string, table_name string, row_count bigint, aqi_sum bigint, first_date date, last_date date"
    return literal_frame(spark, stats + collect_stats("reset"), schema)
