"""UTC dates, times of day and calendar labels.

The expressions use epoch arithmetic instead of timestamp formatting, so their results are independent
of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    get,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Labels stored in the date and time dimensions: days from Sunday, months from January, and the four
# six-hour parts of the UTC day from midnight.
DAY_NAMES = ("dimanche", "lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi")
MONTH_NAMES = (
    "janvier",
    "fevrier",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "aout",
    "septembre",
    "octobre",
    "novembre",
    "decembre",
)
DAY_PARTS = ("nuit", "matin", "apres-midi", "soiree")


def periods_since_epoch(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods (such as minutes, hours or days) from the epoch to ``instant``."""
    return floor(unix_seconds(instant) / period_seconds)


def start_of_hour(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return timestamp_seconds(epoch_hour * HOUR)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(periods_since_epoch(instant, DAY))


def _format_time_part(instant: str, period_seconds: int, modulus: int) -> Column:
    return lpad(
        pmod(periods_since_epoch(instant, period_seconds), modulus).cast("string"),
        2,
        "0",
    )


@cache
def utc_clock(instant: str) -> Column:
    """Format a timestamp column as ``HH:mm`` in UTC."""
    return concat(
        _format_time_part(instant, HOUR, 24),
        lit(":"),
        _format_time_part(instant, MINUTE, 60),
    )


@cache
def iso_instant(instant: str) -> Column:
    """Format a timestamp column as an ISO 8601 UTC string, such as ``2024-03-07T23:00:00Z``."""
    date_str = utc_date(instant).cast("string")
    return concat(
        date_str,
        lit("T"),
        utc_clock(instant),
        lit(":"),
        _format_time_part(instant, 1, 60),
        lit("Z"),
    )


def minute_columns(instant: str = "timestamp_utc") -> dict[str, Column]:
    """Return ``date_utc`` and ``heure_utc``, the two columns that identify a minute in the warehouse."""
    return {"date_utc": utc_date(instant), "heure_utc": utc_clock(instant)}


def to_utc_instant(date_col: Column | str, time_col: Column | str) -> Column:
    """Combine a UTC date and an ``HH:mm`` time of day into a timestamp."""
    hours, minutes = (substring(time_col, start, 2).cast("int") for start in (1, 4))
    return timestamp_seconds(
        unix_date(date_col).cast("bigint") * DAY + hours * HOUR + minutes * MINUTE
    )


def weekday_number(date_col: Column | str, legacy: bool = False) -> Column:
    """Return the weekday from 0 (Sunday) to 6. Legacy warehouses count from Monday instead."""
    return (F.weekday(date_col) if legacy else dayofweek(date_col) - 1).cast("smallint")


def _lookup_label(labels: tuple[str, ...], index: Column) -> Column:
    return get(lit(list(labels)), index.cast("int"))


def day_name(weekday: Column) -> Column:
    """Return the dimension label for a weekday number."""
    return _lookup_label(DAY_NAMES, weekday)


def month_name(month: Column) -> Column:
    """Return the dimension label for a 1-based month number."""
    return _lookup_label(MONTH_NAMES, month - 1)


def day_part(hour: Column) -> Column:
    """Return the dimension label for the part of the day containing a UTC hour."""
    return _lookup_label(DAY_PARTS, floor(hour / 6))


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


class TimeRange(NamedTuple):
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime


def is_on_days(instant: str, epoch_days: Collection[int]) -> Column:
    """Check whether a timestamp falls on any of the given UTC epoch days, using ranges for predicate pushdown."""
    day_set = set(epoch_days)
    starts = sorted(day for day in day_set if day - 1 not in day_set)
    stops = sorted(day + 1 for day in day_set if day + 1 not in day_set)
    range_template = f"{instant} >= timestamp_seconds({{}}L) AND {instant} < timestamp_seconds({{}}L)"
    return expr(
        " OR ".join(
            range_template.format(start * DAY, stop * DAY)
            for start, stop in zip(starts, stops, strict=True)
        )
        or "false"
    )


def month_ranges(as_of: date, months: int) -> list[TimeRange]:
    """Return the last ``months`` calendar months, oldest first, through the end of the day before ``as_of``."""
    midnight = datetime.combine(as_of, time(), UTC)
    yesterday = midnight - timedelta(days=1)
    next_month_index = yesterday.year * 12 + yesterday.month
    starts = [
        datetime(i // 12, i % 12 + 1, 1, tzinfo=UTC)
        for i in range(next_month_index - months, next_month_index)
    ]
    stops = [*starts[1:], midnight]
    return [
        TimeRange(start, stop - timedelta(seconds=1))
        for start, stop in zip(starts, stops)
    ]
