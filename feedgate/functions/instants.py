"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def epoch_period(timestamp: str | Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_epoch_day(timestamp: str | Column) -> Column:
    """Return the number of days between the Unix epoch and a timestamp's UTC date."""
    return epoch_period(timestamp, SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(utc_epoch_day(timestamp))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the exact elapsed time in microseconds."""
    return unix_micros(end) - unix_micros(start)
