"""Parsing and validation rules that the loaders apply to each field of the clean CSV.

Casts alone are too permissive (they accept ``NaN``, ``1d``, ``2024-3-7`` or a tab before a number), so
each field must match its pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from aerostrata.schemas import POLLUTANTS, MAX_TEXT_LENGTHS

# For strings limited to these characters, the cast to double accepts only well-formed numbers.
NUMBER_PATTERN = r"[ 0-9.eE+-]+"
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"


def _if_matches_sql(field: str, pattern: str, value_sql: str) -> str:
    return rf"if({field} RLIKE r'\A{pattern}\z', {value_sql}, null)"


def _parse_text_sql(field: str, max_length: int) -> str:
    return f"if(is_valid_utf8({field}) AND length({field}) BETWEEN 1 AND {max_length}, {field}, null)"


def _number(field: str) -> str:
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return _if_matches_sql(
        field,
        NUMBER_PATTERN,
        f"nanvl(try_cast({field} AS double) % double('inf'), null)",
    )


# SQL to parse each field that the loaders read, in CSV order. Empty or invalid values become null.
_PARSE_EXPRESSIONS = {
    **{
        field: _parse_text_sql(field, max_length)
        for field, max_length in MAX_TEXT_LENGTHS.items()
    },
    "latitude": _number("latitude"),
    "longitude": _number("longitude"),
    "date_utc": _if_matches_sql("date_utc", DATE_PATTERN, "try_cast(date_utc AS date)"),
    "heure_utc": _if_matches_sql("heure_utc", TIME_PATTERN, "heure_utc"),
    "aqi": _if_matches_sql("aqi", INTEGER_PATTERN, "try_cast(aqi AS smallint)"),
    **{pollutant: _number(pollutant) for pollutant in POLLUTANTS},
}
TYPED_FIELDS = tuple(_PARSE_EXPRESSIONS)
REQUIRED_FIELDS = tuple(field for field in TYPED_FIELDS if field not in POLLUTANTS)


def parse_field(field: str) -> Column:
    """Parse a string column to its target type, keeping its name."""
    return expr(f"{_PARSE_EXPRESSIONS[field]} AS {field}")


def parse_fields() -> list[Column]:
    """Parse every string column that the loaders read to its target type, keeping its name."""
    return [parse_field(field) for field in TYPED_FIELDS]


def invalid_fields(raw_struct: str) -> Column:
    """Return the comma-separated names of invalid fields, given parsed columns and a struct of their raw strings."""
    conditions = {field: f"{field} IS NULL" for field in REQUIRED_FIELDS}
    conditions |= {
        field: f"{field} IS NULL AND {raw_struct}.{field} <> ''" for field in POLLUTANTS
    }
    names_sql = ", ".join(
        f"if({condition}, '{field}', null)" for field, condition in conditions.items()
    )
    return expr(f"concat_ws(',', {names_sql})")


def lacks_required_field(raw_struct: str) -> Column:
    """Check whether any required field is null or empty in a struct of raw CSV strings."""
    return expr(
        " OR ".join(
            f"coalesce({raw_struct}.{field}, '') = ''" for field in REQUIRED_FIELDS
        )
    )


def exceeds_text_limit(raw_struct: str) -> Column:
    """Check whether a name or code in a struct of raw CSV strings exceeds its warehouse length limit."""
    return expr(
        " OR ".join(
            f"length({raw_struct}.{field}) > {max_length}"
            for field, max_length in MAX_TEXT_LENGTHS.items()
        )
    )
