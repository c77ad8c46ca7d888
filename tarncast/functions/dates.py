"""Date and time expressions. Timestamps are UTC `timestamp_ntz`, so results do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarncast.functions.values import as_column


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def as_time(value: Column | str) -> Column:
    """Cast a value to `timestamp_ntz`. Dates become midnight and timestamps are unchanged."""
    return as_column(value).cast("timestamp_ntz")


def utc_time(timestamp: Column | str) -> Column:
    """Convert a zoned timestamp to a UTC `timestamp_ntz`. A plain cast would use the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal(date(1970, 1, 1))
    )


def time_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a Python date or naive datetime."""
    return as_time(F.lit(value.isoformat()))


def is_midnight(timestamp: Column | str) -> Column:
    """Return whether a timestamp is exactly midnight."""
    return as_column(timestamp) == as_time(day_of(timestamp))


def horizon_days(
    valid_time: Column | str = "datetime",
    issue_time: Column | str = "reference_datetime",
) -> Column:
    """Return the number of calendar days from the issue date to the valid date, ignoring the time of day."""
    return F.datediff(day_of(valid_time), day_of(issue_time))


def date_array(dates: Iterable[date]) -> Column:
    """Build a sorted array literal of the distinct dates."""
    return F.expr(
        f"array({', '.join(repr(day.isoformat()) for day in sorted(set(dates)))})"
    ).cast("array<date>")


def explode_range(start: int, end: int) -> Column:
    """Generate one row per integer from `start` to `end`, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end)))
