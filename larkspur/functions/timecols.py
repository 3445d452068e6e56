"""Time helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` read timestamps in the session zone; these
work on epoch microseconds, so a job gives the same UTC dates on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        (F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)).cast("long")
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double; negative when ``later`` is earlier."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def timestamp_literal(iso: str) -> Column:
    """A timestamp literal from ISO text with an explicit zone, e.g. ``2026-09-01T00:00:00Z``."""
    return F.timestamp_micros(F.lit(epoch_micros(iso)))


def epoch_micros(iso: str) -> int:
    """Microseconds since the epoch of ISO text; text without a zone is read as UTC."""
    from datetime import datetime, timedelta, timezone

    parsed = datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (parsed - epoch) // timedelta(microseconds=1)
