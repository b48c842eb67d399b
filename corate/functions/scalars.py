"""Numeric checks and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    format_string,
    lit,
    month,
    pmod,
    unix_micros,
    weekday,
    year,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_microseconds(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as a string such as ``2024-10``."""
    day = utc_day(timestamp)
    return format_string("%04d-%02d", year(day), month(day))


def week_start(day: Column) -> Column:
    """Return the Monday of the week that contains ``day``."""
    return date_sub(day, weekday(day))
