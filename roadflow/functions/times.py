"""Timestamp parsing and arithmetic. Calendar fields assume the session time zone is UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.columns import ColumnOrName, column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
KPI_WINDOW = 5 * MINUTE

# Require a full ISO date and time. A plain cast would also accept a bare year, or a bare time dated today.
_ISO_DATE_TIME = (
    r"\A *+\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)?+ *+\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, assuming UTC unless it has an offset. Returns null for invalid input."""
    return F.when(
        column(text).rlike(_ISO_DATE_TIME), column(text).try_cast("timestamp")
    )


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def add_interval(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def floor_micros(epoch_micros: Column, length: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``length``."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(length)))


def period_start(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of the given length."""
    return F.timestamp_micros(floor_micros(F.unix_micros(timestamp), length))


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5
