"""Test data builders. All cities, values and documents are synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerostrata import schemas
from aerostrata.frames import literal_frame
from aerostrata.functions.times import DAY_NAMES, DAY_PARTS, MONTH_NAMES
from aerostrata.operators.star import StarSchema


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, records: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing fields with null."""
    column_names = StructType.fromDDL(schema).names
    return literal_frame(
        spark,
        [[record.get(name) for name in column_names] for record in records],
        schema,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def city(abbr: str | None = "AAA", **changes) -> dict:
    return {
        "ville": f"City {abbr}",
        "abbr": abbr,
        "pays": "XA",
        "latitude": 1.0,
        "longitude": 2.0,
    } | changes


def registry(spark: SparkSession, *codes: str) -> DataFrame:
    """Build a city registry with sequential latitudes starting at 0."""
    cities = [
        (code, f"City {code}", float(n), 2.0, "XA") for n, code in enumerate(codes)
    ]
    return literal_frame(spark, cities, schemas.REGISTRY_SCHEMA)


def reading(at: str | datetime, abbr: str | None = "AAA", **changes) -> dict:
    ts = utc(at) if isinstance(at, str) else at
    source = {
        "doc_path": f"{abbr}/{abbr}_{ts:%Y%m%dT%H%M%S}Z.json",
        "pos": 0,
        "doc_kind": "hourly",
    }
    return (
        source | city(abbr) | {"landed_at": ts, "timestamp_utc": ts, "aqi": 2} | changes
    )


def make_entry(at: str, aqi: int | None = 2, **pollutants) -> dict:
    return {
        "dt": int(utc(at).timestamp()),
        "main": {"aqi": aqi},
        "components": pollutants,
    }


def make_document(abbr: str | None, *entries: dict | None, **meta_overrides) -> str:
    meta = {
        "ville": f"City {abbr}",
        "abbr": abbr,
        "pays": "XA",
        "lat": 1,
        "lon": 2,
    } | meta_overrides
    return json.dumps(
        {"coord": {"lon": 2.5, "lat": 1.5}, "list": entries, "_meta": meta}, indent=2
    )


def landings(spark: SparkSession, *files: tuple[str, str | None]) -> DataFrame:
    """Build a landings DataFrame from ``(path, body)`` pairs, landed one day apart in the given order."""
    records = [
        (n, path, utc(f"2024-03-{n:02}"), body)
        for n, (path, body) in enumerate(files, start=1)
    ]
    return literal_frame(spark, records, schemas.LANDINGS_SCHEMA)


def make_csv_row(at: str, abbr: str = "AAA", **changes) -> dict:
    ts = utc(at)
    time_fields = {
        "timestamp_utc": f"{ts:%FT%TZ}",
        "date_utc": f"{ts:%F}",
        "heure_utc": f"{ts:%H:%M}",
    }
    return (
        {name: str(value) for name, value in city(abbr).items()}
        | time_fields
        | {"aqi": "2"}
        | changes
    )


def write_csv_file(
    path: Path, *records: Mapping, fields: Sequence[str] = schemas.CSV_FIELDS
) -> str:
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, fields, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def make_star_records(readings: Sequence[Mapping]) -> dict[str, list[dict]]:
    """Build fact and dimension records, with surrogate keys in first-seen order and weekdays off by one (Monday = 0)."""
    cities, dates, times, facts = {}, {}, {}, {}
    for record in readings:
        ts = record["timestamp_utc"]
        date_fields = {
            "date_utc": ts.date(),
            "jour": ts.day,
            "mois": ts.month,
            "trimestre": (ts.month + 2) // 3,
        }
        name_fields = {
            "nom_jour": DAY_NAMES[ts.weekday()],
            "nom_mois": MONTH_NAMES[ts.month - 1],
        }
        date_row = (
            date_fields
            | name_fields
            | {
                "annee": ts.year,
                "jour_semaine": ts.weekday(),
                "date_id": 3 * len(dates) + 1,
            }
        )
        time_row = {
            "heure_utc": f"{ts:%H:%M}",
            "heure": ts.hour,
            "minute": ts.minute,
            "heure_id": 2 * len(times) + 1,
        }
        foreign_keys = {
            "ville_id": cities.setdefault(
                record["abbr"], {**record, "ville_id": 5 * len(cities) + 1}
            )["ville_id"],
            "date_id": dates.setdefault(ts.date(), date_row)["date_id"],
            "heure_id": times.setdefault(time_row["heure_utc"], time_row)["heure_id"],
        }
        times[time_row["heure_utc"]]["periode_journee"] = DAY_PARTS[ts.hour // 6]
        facts.setdefault(
            tuple(foreign_keys.values()),
            {**record, **foreign_keys, "fait_id": 2 * len(facts) + 1},
        )
    tables = {
        "fait_qualite_air": facts,
        "dim_ville": cities,
        "dim_date": dates,
        "dim_heure": times,
    }
    return {name: list(rows_by_key.values()) for name, rows_by_key in tables.items()}


def make_star(spark: SparkSession, readings: Sequence[Mapping]) -> StarSchema:
    table_schemas = (
        schemas.FACTS_SCHEMA,
        schemas.DIM_CITY_SCHEMA,
        schemas.DIM_DATE_SCHEMA,
        schemas.DIM_TIME_SCHEMA,
    )
    tables = zip(make_star_records(readings).values(), table_schemas, strict=True)
    return StarSchema(*(make_df(spark, records, schema) for records, schema in tables))
