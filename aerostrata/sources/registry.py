"""The registry of monitored cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from aerostrata.frames import literal_frame
from aerostrata.schemas import REGISTRY_SCHEMA

# The cities monitored when no registry is given: code, name, latitude, longitude, country.
DEFAULT_CITIES = (
    ("AMS", "Amsterdam", 52.3676, 4.9041, "NL"),
    ("TNR", "Antananarivo", -18.8792, 47.5079, "MG"),
    ("BJS", "Beijing", 39.9042, 116.4074, "CN"),
    ("LON", "Londres", 51.5074, -0.1278, "GB"),
    ("PAR", "Paris", 48.8566, 2.3522, "FR"),
)


class UnknownCity(ValueError):
    """Raised when a city code is not in the registry."""


class InvalidRegistry(ValueError):
    """Raised when the registry fails validation and cannot be used to build API requests."""


def read_registry(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the registry from a Parquet table or a ``.json`` array of cities, or use the default if ``path`` is None.

    Raises ``InvalidRegistry`` on missing fields, out-of-range coordinates or duplicate city codes.
    """
    if path is None:
        return literal_frame(spark, DEFAULT_CITIES, REGISTRY_SCHEMA)
    reader = spark.read.schema(REGISTRY_SCHEMA)
    registry = (
        reader.json(path, multiLine=True, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )
    checks = {
        f"without {column}": f"count_if(coalesce(string({column}), '') = '')"
        for column in registry.columns
    }
    checks["not on the globe"] = "count_if(abs(lat) > 90 OR abs(lon) > 180)"
    checks["with a repeated abbr"] = "count(abbr) - count(DISTINCT abbr)"
    violation_counts = registry.selectExpr(*checks.values()).first()
    if any(violation_counts):
        summary = ", ".join(
            f"{count} {label}"
            for label, count in zip(checks, violation_counts, strict=True)
            if count
        )
        raise InvalidRegistry(f"the registry at {path} has faulty cities: {summary}")
    return registry


def select_city(registry: DataFrame, code: str | None) -> DataFrame:
    """Filter the registry by city code (case-insensitive), or return all cities if ``code`` is None."""
    if code is None:
        return registry
    matches = registry.filter(upper("abbr") == code.upper())
    if matches.isEmpty():
        raise UnknownCity(f"no city has the code {code!r}")
    return matches
