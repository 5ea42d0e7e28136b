"""Event-time helpers on epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ms_to_timestamp(ms: Column) -> Column:
    """UTC timestamp of an epoch-millisecond value."""
    return F.timestamp_millis(ms)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def whole_seconds(ms: Column) -> Column:
    """Milliseconds divided by 1000, rounded down."""
    return F.floor(ms / F.lit(1000.0)).cast("long")


def seconds_timestamp(ms: Column) -> Column:
    """UTC timestamp of ``ms`` cut down to whole seconds."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000.0)))
