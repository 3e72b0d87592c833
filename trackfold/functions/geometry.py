"""Planar geometry as Spark column expressions: segment distance, crossing and containment tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfold.functions.numeric import hypot


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance from a point to a closed segment (projection clamped to its ends)."""
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    t = F.when(l2 == 0, F.lit(0.0)).otherwise(((px - x1) * dx + (py - y1) * dy) / l2)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def orientation(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """Sign of the turn a -> b -> c: 1 counter-clockwise, -1 clockwise, 0 collinear."""
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(ax, ay, bx, by, qx, qy) -> Column:
    """For a collinear point q: does it lie within the bounding box of segment a-b."""
    return (
        (qx >= F.least(ax, bx)) & (qx <= F.greatest(ax, bx)) & (qy >= F.least(ay, by)) & (qy <= F.greatest(ay, by))
    )


def segments_meet(p1x, p1y, q1x, q1y, p2x, p2y, q2x, q2y) -> Column:
    """True when two closed segments share at least one point (touching and overlap included)."""
    o1 = orientation(p1x, p1y, q1x, q1y, p2x, p2y)
    o2 = orientation(p1x, p1y, q1x, q1y, q2x, q2y)
    o3 = orientation(p2x, p2y, q2x, q2y, p1x, p1y)
    o4 = orientation(p2x, p2y, q2x, q2y, q1x, q1y)
    general = (o1 != o2) & (o3 != o4)
    return (
        general
        | ((o1 == 0) & _on_segment(p1x, p1y, q1x, q1y, p2x, p2y))
        | ((o2 == 0) & _on_segment(p1x, p1y, q1x, q1y, q2x, q2y))
        | ((o3 == 0) & _on_segment(p2x, p2y, q2x, q2y, p1x, p1y))
        | ((o4 == 0) & _on_segment(p2x, p2y, q2x, q2y, q1x, q1y))
    )


def ray_crosses(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Does a ray from the point towards +x cross the edge (half-open rule on the edge's y span)."""
    straddles = (y1 > py) != (y2 > py)
    x_at = x1 + F.try_divide((py - y1) * (x2 - x1), y2 - y1)
    return straddles & (px < x_at)


def on_edge(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Is the point on the closed edge."""
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return (cross == 0) & _on_segment(x1, y1, x2, y2, px, py)
