"""Instants and spans as Spark literals, and trailing-window predicates."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from an ISO text or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal, so Catalyst folds it into scan filters."""
    return F.lit(instant(value)).cast("timestamp")


def day(value: str | date) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value


def since(ts: str | Column, as_of: str | datetime, span: timedelta) -> Column:
    """``ts >= as_of - span``: inclusive, with no upper bound."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col >= ts_lit(instant(as_of) - span)


def between(ts: str | Column, start: str | datetime, end: str | datetime) -> Column:
    """``start <= ts < end``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def micros_between(a: Column, b: Column) -> Column:
    """Microseconds from ``a`` to ``b``."""
    return F.unix_micros(b) - F.unix_micros(a)
