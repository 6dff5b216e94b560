"""Export a snapshot of a deployment as plain Parquet tables for analysts and the predefined queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aerostrata.operators.flatten import parse_archive_readings
from aerostrata.operators.numbering import with_sorted_sequence
from aerostrata.plans.etl import Etl
from aerostrata.schemas import CSV_FIELDS
from aerostrata.session import run_in_parallel
from aerostrata.sources.clean_csv import read_csv_text
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.provider import call_log
from aerostrata.sources.warehouse import CITIES, DATES, FACTS, TIMES


def _to_delivery(csv_df: DataFrame) -> DataFrame:
    numbered, _ = with_sorted_sequence(csv_df, ["position"], "row_no")
    return numbered.select("row_no", lit(1).alias("delivery"), *CSV_FIELDS)


def extract_tables(etl: Etl, output_dir: str) -> Dataset:
    """Write every :class:`Dataset` table to a new ``output_dir``, with the current clean CSV as the only delivery."""
    spark = etl.warehouse.spark
    raw = etl.collector.raw
    star = etl.warehouse.star()
    tables = {
        "villes": etl.collector.registry,
        "api_calls": call_log(spark, etl.site.calls).read(),
        "repair_calls": call_log(spark, etl.site.calls)
        .read()
        .filter("endpoint = 'history'"),
        "raw_documents": raw.landings(),
        "readings": parse_archive_readings(raw.files()),
        "clean_rows": _to_delivery(read_csv_text(spark, etl.site.clean_csv)),
        FACTS.name: star.facts,
        CITIES.name: star.cities,
        DATES.name: star.dates,
        TIMES.name: star.times,
    }
    dataset = Dataset(spark, output_dir)
    run_in_parallel(
        spark,
        *(partial(df.write.parquet, dataset.path(name)) for name, df in tables.items()),
    )
    return dataset
