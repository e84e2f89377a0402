"""Event-time arithmetic on exact epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def micros_to_timestamp(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_to_grid(ts: Column, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms`` milliseconds since the epoch (UTC)."""
    step = F.lit(int(step_ms) * 1000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, step))
