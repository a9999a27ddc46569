"""UTC time arithmetic that does not depend on the session time zone.

Day, hour and minute buckets are computed from epoch microseconds, so a
session configured for another zone still books events to UTC calendar days.
Durations are whole milliseconds, truncated.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_micros(ts: Column, unit: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(unit))


def truncate(ts: Column, unit: int) -> Column:
    """Start of the UTC bucket of ``unit`` microseconds holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, unit))


def utc_midnight(ts: Column) -> Column:
    """Midnight UTC of the day holding ``ts``."""
    return truncate(ts, MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (end >= start), truncated."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def to_utc_micros(value: datetime | str | None) -> int | None:
    """Epoch microseconds of a datetime or ISO text; naive values are read as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: datetime | str) -> Column:
    """A timestamp literal for a datetime or ISO text (naive means UTC)."""
    return F.timestamp_micros(F.lit(to_utc_micros(value)))
