"""Small versions of all input tables, filled with permitted edge cases.

All data is synthetic, including the malformed documents and invalid CSV fields.
"""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata import schemas
from aerostrata.functions.times import month_ranges
from aerostrata.queries.collection import AS_OF, SNAPSHOT_AT
from tests.builders import make_csv_row, reading, make_star_records, utc

SCHEMAS = {
    "villes": schemas.REGISTRY_SCHEMA,
    "api_calls": schemas.API_CALLS_SCHEMA,
    "repair_calls": schemas.API_CALLS_SCHEMA,
    "raw_documents": schemas.LANDINGS_SCHEMA,
    "readings": schemas.READINGS_SCHEMA,
    "clean_rows": schemas.DELIVERIES_SCHEMA,
    "fait_qualite_air": schemas.FACTS_SCHEMA,
    "dim_ville": schemas.DIM_CITY_SCHEMA,
    "dim_date": schemas.DIM_DATE_SCHEMA,
    "dim_heure": schemas.DIM_TIME_SCHEMA,
}

# (code, name, latitude, longitude, country). Covers near-duplicate codes and names, shared coordinates, a pole, longitude 180.
CITIES = [
    ("AAA", 'Port "Neuf", le', 10.0, 179.9, "XA"),
    ("aaa", 'PORT "NEUF", LE', 10.0, -179.9, "xa"),
    ("AAA ", 'Port "Neuf", le', 10.0, 179.9, "XA"),
    ("É𝔘", "../İzmir ΟΔΟΣ", 89.9, 0.0, "XB"),
    ("𝔘𝔘𝔘𝔘𝔘", "𝔘" * 100, 89.9, 180.0, "XB"),
    ("#1", "#two\nlines\\", 0.0, 0.0, "null"),
    ("Ａ", " padded\r\n ", 0.3, 0.1, "XA"),
    ("NONE", "Nowhere", -45.0, 20.0, "XC"),
]
INVALID_BODIES = [
    None,
    "",
    "<html>",
    '{"list": [{"dt": 1',
    "[{}]",
    "{} {}",
    "null",
    '{"list": [{"dt": "7"}]}',
]
EDGE_CASE_BODIES = [
    "{}",
    ' {"list": null}\n',
    '{"list": 3}',
    '{"list": [null, {}, {"dt": 0}]}',
]
EDGE_CASE_FIELDS = [
    "",
    None,
    " 3 ",
    "+4",
    "2.5",
    "1e2",
    ".5",
    "5.",
    "1e999",
    "NaN",
    "1d",
    "٣",
    "40000",
    "1 2",
    "-",
    "\t1",
]
EDGE_CASE_TIMES = [
    "2024-02-30",
    "2024-3-7",
    " 2024-03-07",
    "24:00",
    "7:05",
    "07:05:00",
    "07:05\n",
]

FIRST_HOUR = utc("2024-02-28 00:00")


def _generate_measures(rng: Random) -> dict:
    def random_concentration() -> float | None:
        return (
            rng.choice([None, 0.0, -9999.0, 5e4])
            if rng.random() < 0.08
            else round(rng.uniform(1, 50), 2)
        )

    return {"aqi": rng.choice([None, 0, 1, 2, 3, 3, 4, 4, 5, 5, 6])} | {
        name: random_concentration() for name in schemas.POLLUTANTS
    }


def _generate_city(rng: Random, city: tuple) -> dict:
    code, name, latitude, longitude, country = city
    fields = {
        "abbr": code,
        "ville": name,
        "latitude": latitude,
        "longitude": longitude,
        "pays": country,
    }
    overrides = [
        {"ville": None},
        {"ville": ""},
        {"ville": "Renamed"},
        {"abbr": None},
        {"abbr": ""},
        {"abbr": "TOOLONG"},
    ]
    return fields | (
        rng.choice([*overrides, {"latitude": None}, {"pays": None}])
        if rng.random() < 0.06
        else {}
    )


def _generate_readings(rng: Random) -> list[dict]:
    records = []
    for city in CITIES[:-1]:
        measures = _generate_measures(rng)
        hours = [
            FIRST_HOUR + timedelta(hours=n)
            for n in range(rng.choice([60, 140]))
            if rng.random() < 0.93
        ]
        for n, hour in enumerate(
            [utc("1970-01-01"), utc("2023-12-31 23:00"), utc("2024-01-01"), *hours]
        ):
            for version in range(rng.choice([1, 1, 2, 4])):
                measures = measures if 20 < n < 32 else _generate_measures(rng)
                offset = rng.choice([0, 0, 4, 59, 1800, 3599]) if version else 0
                source = {
                    "doc_path": f"{rng.choice('aBé𝔘Ａ')}/{len(records) // 3}.json",
                    "pos": len(records) % 3,
                    "doc_kind": (
                        "snapshot"
                        if offset
                        else rng.choice(["hourly", "hourly", "backfill", None])
                    ),
                    "landed_at": hour
                    + timedelta(seconds=rng.choice([-0.5, 60, 3600.25, 86400, 4e5])),
                }
                records.append(
                    reading(hour + timedelta(seconds=offset))
                    | _generate_city(rng, city)
                    | measures
                    | source
                )
    return (
        rng.sample(records, len(records))
        + rng.choices(records, k=50)
        + [records[40]] * 600
    )


def _generate_body(rng: Random, start, meta: dict | None) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(INVALID_BODIES + EDGE_CASE_BODIES)
    entries = []
    for _ in range(rng.choice([0, 1, 2, 5])):
        components = _generate_measures(rng)
        aqi = 40_000 if rng.random() < 0.05 else components.pop("aqi")
        epoch_seconds = int(start.timestamp()) + rng.choice([0, 0, 4, 3600, 86400])
        entries.append(
            {"main": {"aqi": aqi}, "components": components, "dt": epoch_seconds}
        )
    return json.dumps(
        {"list": entries} | ({"_meta": meta} if meta else {}),
        indent=1,
        ensure_ascii=False,
    )


def _generate_raw_documents(rng: Random) -> list[dict]:
    start_by_suffix = {
        "20240307T230000Z": "03-07 23:00",
        "20240308T000002Z": "03-08",
        "history_20240201_20240229": "02-28",
    }
    start_by_suffix |= {
        f"20240229T{hour:02}0000Z": f"02-29 {hour:02}:00" for hour in range(4)
    }
    records = []
    for landing_id in rng.sample(range(1000), 90):
        city = rng.choice(CITIES[:-1])
        suffix = rng.choice(list(start_by_suffix))
        fields = _generate_city(rng, city)
        body = _generate_body(
            rng,
            utc(f"2024-{start_by_suffix[suffix]}"),
            fields | {"lat": fields["latitude"], "lon": 1},
        )
        path = f"{city[0]}/{city[0]}_{suffix}.json"
        landed_at = utc(f"2024-03-0{rng.randint(5, 8)}")
        records.append(
            {
                "landing_id": landing_id,
                "doc_path": path,
                "landed_at": landed_at,
                "body": body,
            }
        )
    return records


def _generate_calls(rng: Random, requests: list[tuple]) -> list[dict]:
    calls = [
        {
            **dict(
                zip(
                    ("lat", "lon", "endpoint", "range_start", "range_end"),
                    (*coordinates, *request),
                    strict=True,
                )
            ),
            "called_at": SNAPSHOT_AT - timedelta(minutes=rng.randint(0, 400)),
            "elapsed_ms": rng.randint(1, 15_000),
            "http_status": rng.choice([200, 200, 200, 304, 400, 429, None]),
            "body": _generate_body(rng, request[1], None),
        }
        for coordinates in sorted({city[2:4] for city in CITIES})
        for request in requests
        for _ in range(rng.randint(0, 5))
    ]
    return [
        call | {"call_id": n} for n, call in enumerate(rng.sample(calls, len(calls)))
    ]


def _generate_clean_rows(rng: Random) -> list[dict]:
    def make_row(city: tuple, offset_minutes: int) -> dict:
        fields = dict(
            zip(("abbr", "ville", "latitude", "longitude", "pays"), city, strict=True)
        )
        values = fields | _generate_measures(rng) | {"aqi": rng.randint(1, 5)}
        timestamp = FIRST_HOUR + timedelta(minutes=offset_minutes)
        return make_csv_row(f"{timestamp:%F %T}") | {
            name: "" if value is None else str(value) for name, value in values.items()
        }

    def make_dirty_rows() -> list[dict]:
        records = [
            make_row(rng.choice(CITIES), rng.choice([0, 7, 60, 1440, 20_000]))
            for _ in range(150)
        ]
        overrides = [
            {rng.choice(schemas.CSV_FIELDS): rng.choice(EDGE_CASE_FIELDS)}
            for _ in range(90)
        ]
        overrides += [
            {name: text}
            for name in ("date_utc", "heure_utc")
            for text in EDGE_CASE_TIMES
        ]
        return [
            record | (overrides.pop() if overrides else {}) for record in records
        ] + [dict.fromkeys(schemas.CSV_FIELDS)]

    valid_rows = [make_row(city, 3) for city in CITIES[:4]]
    dirty_rows = make_dirty_rows()
    deliveries = {
        -1: valid_rows,
        2: dirty_rows,
        3: dirty_rows[::-1],
        9: [valid_rows[0] | {"aqi": ""}],
        10: make_dirty_rows(),
    }
    all_rows = [
        record | {"delivery": delivery_id}
        for delivery_id, records in deliveries.items()
        for record in records
    ]
    return [
        record | {"row_no": n}
        for n, record in zip(
            rng.sample(range(-50, 5000), len(all_rows)), all_rows, strict=True
        )
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    required_fields = (*schemas.CITY_FIELDS, "aqi")
    valid_readings = [
        r
        for r in readings
        if all(r[name] not in (None, "", "TOOLONG") for name in required_fields)
    ]
    requests = [
        ("current", SNAPSHOT_AT, SNAPSHOT_AT),
        ("history", utc("2024-03-07 23:00"), utc("2024-03-08")),
    ]
    requests += [("history", *month) for month in month_ranges(AS_OF, 3)]
    hours = [FIRST_HOUR + timedelta(hours=n) for n in range(60)]
    return {
        "villes": [
            dict(zip(("abbr", "nom", "lat", "lon", "pays"), fields, strict=True))
            for fields in CITIES
        ],
        "api_calls": _generate_calls(rng, requests),
        "raw_documents": _generate_raw_documents(rng),
        "readings": readings,
        "clean_rows": _generate_clean_rows(rng),
        "repair_calls": _generate_calls(
            rng, [("history", hour, hour) for hour in hours] + requests
        ),
        **make_star_records(
            [
                r
                for r in valid_readings
                if r["abbr"] != "#1" and r["timestamp_utc"] < utc("2024-03-04")
            ]
        ),
    }


def write_tables(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
