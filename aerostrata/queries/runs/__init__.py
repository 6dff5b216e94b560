"""End-to-end runs from the provider to the warehouse, on working copies of the raw folder and the tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.analytics.summaries import city_overview, monthly_summary
from aerostrata.frames import checkpoint, union_all
from aerostrata.plans.load import load_csv
from aerostrata.plans.quarantine import Quarantine
from aerostrata.plans.site import Site
from aerostrata.queries.collection import AS_OF, HOURLY_AT, SNAPSHOT_AT
from aerostrata.schemas import MEASURES, MINUTE_KEY
from aerostrata.session import new_work_folder
from aerostrata.sources import replay
from aerostrata.sources.dataset import Dataset
from aerostrata.sources.warehouse import ParquetWarehouse, Warehouse
