"""Access to a folder that stores the project's tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerostrata import schemas
from aerostrata.operators.star import StarSchema
from aerostrata.sources.raw_zone import RawZone
from aerostrata.sources.warehouse import CITIES, DATES, FACTS, TIMES, ParquetWarehouse


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in ``folder``, each with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def registry(self) -> DataFrame:
        """Read the registry of monitored cities."""
        return self._read("villes", schemas.REGISTRY_SCHEMA)

    def api_calls(self) -> DataFrame:
        """Read the log of provider API calls."""
        return self._read("api_calls", schemas.API_CALLS_SCHEMA)

    def repair_calls(self) -> DataFrame:
        """Read the log of API calls used to refetch rejected files and backfill gaps in the hourly series."""
        return self._read("repair_calls", schemas.API_CALLS_SCHEMA)

    def landings(self) -> DataFrame:
        """Read the log of all writes to the raw zone."""
        return self._read("raw_documents", schemas.LANDINGS_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the archived readings, which are flattened but not deduplicated."""
        return self._read("readings", schemas.READINGS_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read successive versions of the clean CSV as text."""
        return self._read("clean_rows", schemas.DELIVERIES_SCHEMA)

    def star(self) -> StarSchema:
        """Read the stored warehouse's fact and dimension tables."""
        return StarSchema(
            *(
                self._read(layout.name, layout.schema)
                for layout in (FACTS, CITIES, DATES, TIMES)
            )
        )

    def warehouse_copy(self, folder: str) -> ParquetWarehouse:
        """Create a working copy of the stored warehouse that writes its changes under ``folder``."""
        warehouse = ParquetWarehouse(self.spark, folder)
        for table in warehouse.tables:
            table.start_from(self.path(table.layout.name))
        return warehouse

    def raw_zone_copy(self, folder: str) -> RawZone:
        """Create a working copy of the raw zone that writes new landings under ``folder``."""
        raw_zone = RawZone(self.spark, folder)
        raw_zone.start_from(self.path("raw_documents"))
        return raw_zone
