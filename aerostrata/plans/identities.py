"""Repair missing, miscased or renamed city identities from the registry so that exports retain those readings."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, translate

from aerostrata.frames import checkpoint_and_count, checkpoint_with_metrics
from aerostrata.operators.dedup import SOURCE_ORDER, clean_readings
from aerostrata.operators.joins import lookup_join
from aerostrata.plans.export import ExportReport, export_by_city
from aerostrata.plans.quarantine import Quarantine
from aerostrata.schemas import CITY_FIELDS, MEASURES
from aerostrata.session import run_in_parallel
from aerostrata.sources.clean_csv import write_clean_csv

log = logging.getLogger(__name__)

REPAIR_TYPES = ("restored", "recoded", "relabelled", "none")

_REPAIR_TYPE_SQL = f"""
    CASE WHEN coalesce(abbr, '') = '' THEN 'restored'
         WHEN abbr <> city.abbr THEN 'recoded'
         WHEN NOT struct({", ".join(CITY_FIELDS)}) <=> city THEN 'relabelled'
         ELSE 'none' END AS repair"""


@dataclass(frozen=True)
class IdentityRepairResult:
    """The cleaned ``rows``, their counts by repair type, and the export report."""

    counts: dict[str, int]
    exports: ExportReport
    rows: DataFrame = field(repr=False)


def _lowercase_code(column_name: str) -> Column:
    return translate(column_name, ascii_uppercase, ascii_lowercase).alias("folded")


def with_registered_city(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each reading's ``code`` and the matching registry entry as a ``city`` struct (null if unmatched).

    The code falls back to the first directory of the reading's path. An exact match takes precedence;
    otherwise an ASCII case-insensitive match is used, provided it is unique.
    """
    city_struct = expr(
        "struct(nom AS ville, abbr, pays, lat AS latitude, lon AS longitude)"
    )
    # The collected lists stay small: a five-letter code has at most 32 case variants.
    city_lookup, lookup_count = checkpoint_and_count(
        registry.groupBy(_lowercase_code("abbr")).agg(
            collect_list(city_struct).alias("alike")
        )
    )
    with_code = readings.selectExpr(
        "*", "coalesce(nullif(abbr, ''), substring_index(doc_path, '/', 1)) AS code"
    )
    joined = lookup_join(
        with_code.select("*", _lowercase_code("code")),
        city_lookup,
        ["folded"],
        ["doc_path", "pos"],
        "left",
        lookup_count,
    )
    city_match_sql = "get(alike, if(size(alike) = 1, 0, int(array_position(alike.abbr, code)) - 1)) AS city"
    return joined.selectExpr(*with_code.columns, city_match_sql)


def repair_identities(
    readings: DataFrame,
    registry: DataFrame,
    csv_path: str,
    export_dir: str,
    quarantine: Quarantine,
) -> IdentityRepairResult:
    """Match ``readings`` to their registered cities, then overwrite the clean CSV and the exports.

    Readings are deduplicated per city and second across all spellings of a city, using the standard cleaning rule.
    ``repair`` is 'restored' if the code came from the path, 'recoded' if the code changed, 'relabelled' if the name,
    country or coordinates changed, and 'none' otherwise. Unmatched readings overwrite ``quarantine.unregistered``.
    """
    with_city = with_registered_city(readings, registry)
    repaired = with_city.filter("city IS NOT NULL").selectExpr(
        "city.*", "timestamp_utc", *SOURCE_ORDER, *MEASURES, _REPAIR_TYPE_SQL
    )
    count_exprs = (
        f"count_if(repair = '{repair_type}')" for repair_type in REPAIR_TYPES
    )
    cleaned, counts = checkpoint_with_metrics(
        clean_readings(repaired).drop("pos"), *count_exprs
    )
    run_in_parallel(
        readings.sparkSession,
        lambda: write_clean_csv(cleaned, csv_path),
        lambda: quarantine.unregistered.replace(
            with_city.filter("city IS NULL").distinct()
        ),
    )
    result = IdentityRepairResult(
        dict(zip(REPAIR_TYPES, counts, strict=True)),
        export_by_city(registry, csv_path, export_dir),
        cleaned,
    )
    log.info("%s", result)
    return result
