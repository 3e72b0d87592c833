"""Comparison helpers for query results."""

from __future__ import annotations

import math


def norm(v, places: int = 6):
    """A comparable form of a value: floats rounded, NaN as text, structs as sorted items."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(values, places: int = 6):
    return sorted((norm(tuple(r), places) for r in values), key=sort_key)
