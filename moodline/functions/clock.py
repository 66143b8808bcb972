"""UTC calendar arithmetic on epoch values, so that no result depends on a time zone setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, from the Unix epoch, of the `seconds`-long period containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its `seconds`-long period."""
    return period_start_from_index(period_index(timestamp, seconds), seconds)


def period_start_from_index(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return F.timestamp_seconds(index * seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return period_start(timestamp, HOUR)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def within(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether `end` is between 0 and `seconds` seconds after `start`, inclusive."""
    return (F.unix_micros(end) - F.unix_micros(start)).between(0, seconds * MICROS)
