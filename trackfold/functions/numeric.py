"""Numeric guards that keep NaN and infinities out of thresholds and averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    Spark orders NaN above every number, so ``abs(x) < inf`` rejects NaN and both
    infinities in one comparison.
    """
    return c.isNotNull() & (F.abs(c) < F.lit(INF))


def finite_or_null(c: Column) -> Column:
    """The value if finite, else NULL (Spark treats ``NaN > 0.5`` as true)."""
    return F.when(is_finite(c), c)


def nonzero_dt(dt: Column, zero_dt: float) -> Column:
    """A time step with exact zeros replaced by a tiny positive interval."""
    return F.when(dt == 0, F.lit(zero_dt)).otherwise(dt)


def hypot(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)
