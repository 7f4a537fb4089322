"""Arithmetic on ``TIMESTAMP_NTZ`` values that is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.ratios import rounded_ratio

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def date_literal(day: date) -> Column:
    """Return a date literal, dropping the time component of a ``datetime``."""
    return F.expr(f"DATE '{date.isoformat(day)}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the unrounded hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def rounded_hours(seconds: Column) -> Column:
    """Convert exact seconds to hours, rounded to one decimal place."""
    return rounded_ratio(seconds, F.lit(SECONDS_PER_HOUR))


def mean_hours(total_seconds: Column, count: Column) -> Column:
    """Return the mean duration in hours to one decimal place, or null if ``count`` is zero."""
    return rounded_ratio(total_seconds, count * SECONDS_PER_HOUR)
