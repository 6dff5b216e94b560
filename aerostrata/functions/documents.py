"""Strict parsing of the provider's JSON documents, using only built-in expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    left,
    lit,
    octet_length,
    rtrim,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from aerostrata.schemas import POLLUTANT_COLUMNS_DDL

# String fields of the metadata envelope that the collector adds to each response.
META_TEXT_FIELDS = (
    "ville",
    "abbr",
    "pays",
    "type",
    "collecte_le",
    "heure_debut",
    "heure_fin",
    "plage_debut",
    "plage_fin",
)
# Maps each document kind to the envelope field that uniquely identifies it.
TIME_FIELD_BY_KIND = {
    "snapshot": "collecte_le",
    "hourly": "heure_debut",
    "backfill": "plage_debut",
}

MAX_EPOCH_SECONDS = 253_402_300_799

# Text is declared as variant because a string field would silently accept numbers and objects too.
_DOCUMENT_SCHEMA = f"""
    coord struct<lon double, lat double>,
    list array<struct<main struct<aqi int>, components struct<{POLLUTANT_COLUMNS_DDL}>, dt bigint>>,
    _meta struct<lat double, lon double, {", ".join(f"{field} variant" for field in META_TEXT_FIELDS)}>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def _bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), expression)[0]


def _parse_json_object(body: Column, *fields: str) -> Column:
    """Parse ``body`` as a struct of ``fields``; null unless it is exactly one JSON object matching that schema.

    ``from_json`` stops reading after the first value and would accept trailing text, so the body is
    wrapped in an array between two sentinels containing its hash. Both sentinels are parsed at their
    expected positions only if the body's delimiters are balanced and it has no extra content.
    """
    digest = xxhash64(body).cast("string")
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"parts":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    schema = f"parts array<struct<{', '.join(['_seal string', *fields])}>>, bad string"

    def unwrap(wrapper: Column) -> Column:
        sentinels = wrapper["parts"]["_seal"]
        sentinels_match = (
            (size(sentinels) == 3)
            & (get(sentinels, 0) == digest)
            & (get(sentinels, 2) == get(sentinels, 0))
        )
        return when(wrapper["bad"].isNull() & sentinels_match, get(wrapper["parts"], 1))

    return _bind_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


@cache
def is_json_object(body: str) -> Column:
    """Check whether the column ``body`` is exactly one well-formed JSON object, regardless of its fields."""
    return _parse_json_object(col(body)).isNotNull()


def _parse_envelope(body: Column, *fields: str) -> Column:
    return from_json(
        body, f"_meta struct<{', '.join(f'{field} string' for field in fields)}>"
    )["_meta"]


def _envelope_text(body: Column, meta: Column, field: str) -> Column:
    """Extract a string field from the parsed envelope ``meta``.

    Spark decodes variant strings with the JVM's default charset, which may not be UTF-8, so
    non-ASCII values are re-parsed from the body.
    """
    text = meta[field].cast("string")
    return when(
        octet_length(text) > F.length(text), _parse_envelope(body, field)[field]
    ).otherwise(text)


@cache
def parse_document(body: str) -> Column:
    """Parse the column ``body`` into a struct of city fields, ``kind`` and ``entries``; null if it is invalid.

    A valid body is one JSON object in which every known field is absent, null or of its declared
    type, and whose timestamps are between 1970 and 9999. Unknown fields are ignored. The city
    comes from the envelope because the provider's own ``coord`` is snapped to its grid.
    """

    def validate_and_extract(document: Column) -> Column:
        meta = document["_meta"]
        entries = document["list"]
        text_values = array(*(meta[field] for field in META_TEXT_FIELDS))
        has_invalid_type = exists(
            text_values, lambda value: ~schema_of_variant(value).isin("STRING", "VOID")
        )
        has_invalid_timestamp = exists(
            entries["dt"],
            lambda epoch_seconds: ~epoch_seconds.between(0, MAX_EPOCH_SECONDS),
        )
        kind = coalesce(
            *(
                when(meta[field].cast("string").isNotNull(), name)
                for name, field in TIME_FIELD_BY_KIND.items()
            )
        )
        content = struct(
            *(
                _envelope_text(col(body), meta, field).alias(field)
                for field in ("ville", "abbr", "pays")
            ),
            meta["lat"].alias("latitude"),
            meta["lon"].alias("longitude"),
            kind.alias("kind"),
            entries.alias("entries"),
        )
        return when(
            document.isNotNull()
            & ~(has_invalid_type | has_invalid_timestamp).eqNullSafe(True),
            content,
        )

    return _bind_once(
        _parse_json_object(col(body), _DOCUMENT_SCHEMA), validate_and_extract
    )


def entry_count(document: Column) -> Column:
    """Count the entries of a parsed document: 0 if it has no list, null if parsing failed."""
    return _bind_once(
        document,
        lambda doc: when(doc.isNotNull(), coalesce(array_size(doc["entries"]), lit(0))),
    )


def list_length(body: Column) -> Column:
    """Return the length of a body's ``list`` regardless of element type, or 0 if it is not an array."""
    length = array_size(from_json(body, "list array<string>")["list"])
    return when(body.isNotNull(), coalesce(length, lit(0)))


def envelope_fields(body: Column, *fields: str) -> list[Column]:
    """Extract the given string fields from a body's ``_meta``."""
    meta = _parse_envelope(body, *fields)
    return [meta[field].alias(field) for field in fields]


def with_envelope(body: Column, meta: Column) -> Column:
    """Append ``_meta`` as the last member of a JSON object, preserving the existing members verbatim."""
    trimmed = rtrim(body, lit(" \t\r\n"))
    members = left(trimmed, F.length(trimmed) - 1)
    comma = when(body.contains('"'), ",").otherwise("")
    return concat(members, comma, lit('"_meta":'), meta, lit("}"))
