"""UTC timestamp arithmetic in integer microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{duration // MILLISECOND} milliseconds"


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned ``period`` containing ``timestamp``."""
    return F.timestamp_micros(_floor_to_period_micros(timestamp, period))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return F.call_function(
        "div",
        _floor_to_period_micros(timestamp, period),
        F.lit(to_microseconds(period)),
    )


def period_start_from_index(index: Column, period: timedelta) -> Column:
    """Return the start of the period at ``index``; the inverse of :func:`period_index`."""
    return F.timestamp_micros(index.cast("long") * to_microseconds(period))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return period_start(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end`` minus ``start`` in fractional units; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_microseconds(unit)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(duration))


def add_minutes(timestamp: Column | str, minutes: Column) -> Column:
    """Add a per-row number of whole minutes to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + minutes.cast("long") * to_microseconds(MINUTE)
    )


def _floor_to_period_micros(timestamp: Column | str, period: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(period)))
