"""Time helpers. Instants are UTC; "now" is always an explicit ``as_of`` argument."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(value: str | datetime) -> datetime:
    """Parse an ISO-8601 instant (``2026-06-01T00:00:00Z``) into an aware UTC datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)


def as_of_literal(as_of: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.lit(utc_instant(as_of)).cast("timestamp")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def age_days(ts: Column, as_of: str | datetime) -> Column:
    """Whole days elapsed from ``ts`` to ``as_of``, rounded down."""
    micros = F.lit(int(utc_instant(as_of).timestamp() * 1_000_000)) - F.unix_micros(ts)
    return F.floor(micros / F.lit(86_400 * 1_000_000)).cast("int")
