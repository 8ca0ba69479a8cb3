"""Helpers for ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats or invalid dates."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds.

    Avoids ``timestamp_diff``, which converts through the session time zone and loses an hour when
    daylight saving time starts.
    """
    return (end - start).cast("decimal(18,6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00."""
    return seconds_between(time_literal(date(1970, 1, 1)), timestamp)
