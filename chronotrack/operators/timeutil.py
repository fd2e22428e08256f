"""Differences between UTC wall-clock timestamps, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end < start)."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def fractional_seconds_between(start: Column, end: Column) -> Column:
    return (micros_between(start, end) / F.lit(1_000_000.0)).cast("double")


def whole_hours_between(start: Column, end: Column) -> Column:
    return F.floor(micros_between(start, end) / F.lit(3_600_000_000)).cast("long")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal, independent of the Python and session zones."""
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
