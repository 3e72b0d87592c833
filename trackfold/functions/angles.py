"""Angle arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_angle(a: Column) -> Column:
    """Wrap an angle in radians into [-pi, pi] as atan2(sin a, cos a)."""
    return F.atan2(F.sin(a), F.cos(a))


def angle_gap(a: Column, b: Column) -> Column:
    """Absolute shortest difference of two headings, within [0, pi]."""
    return F.abs(wrap_angle(a - b))


def quaternion_yaw(qw: Column, qx: Column, qy: Column, qz: Column) -> Column:
    """Heading (rotation about z) of a unit quaternion; null if any part is null."""
    return F.atan2(2.0 * (qw * qz + qx * qy), 1.0 - 2.0 * (qy * qy + qz * qz))
