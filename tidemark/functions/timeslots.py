"""Exact integer arithmetic on epoch times for window assignment.

Window ends are multiples of a slide since the epoch.  ``floor_div`` is exact
for negative times too, so windows before 1970 are placed correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000
# The earliest whole second that a timestamp can hold.
_FIRST_SECOND = -9_223_372_036_854


def floor_div(value: Column, divisor: int) -> Column:
    """Floor division of a long column by a positive integer constant."""
    d = F.lit(divisor).cast("bigint")
    below = F.when((value < 0) & (F.pmod(value, d) != 0), F.lit(1)).otherwise(F.lit(0))
    return F.call_function("div", value, d) - below.cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def epoch_millis(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def parse_interval_micros(text: str) -> int:
    """Length of a simple duration such as ``"5 minutes"`` or ``"1 hour"`` in microseconds."""
    units = {
        "millisecond": 1000, "milliseconds": 1000, "ms": 1000,
        "second": MICROS_PER_SECOND, "seconds": MICROS_PER_SECOND, "s": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND, "minutes": 60 * MICROS_PER_SECOND, "min": 60 * MICROS_PER_SECOND,
        "hour": 3600 * MICROS_PER_SECOND, "hours": 3600 * MICROS_PER_SECOND, "h": 3600 * MICROS_PER_SECOND,
        "day": 86400 * MICROS_PER_SECOND, "days": 86400 * MICROS_PER_SECOND,
    }
    parts = text.strip().split()
    if len(parts) != 2 or parts[1].lower() not in units:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(parts[0]) * units[parts[1].lower()]


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(floor_div(F.unix_seconds(c), 86_400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = floor_div(F.unix_seconds(c), 3_600) * F.lit(3_600)
    return F.timestamp_seconds(F.greatest(start, F.lit(_FIRST_SECOND)))
