"""Binning helpers: first matching range, right-closed bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col, ranges, default=None) -> Column:
    """Label of the first inclusive ``(lo, hi, label)`` range holding the
    value (``hi`` None means unbounded); ``default`` otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in ranges:
        cond = c >= lo if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def cut(col, edges, labels, include_lowest: bool = False) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``;
    NULL outside every bin. ``include_lowest`` closes the first bin on the
    left as well."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (c >= lo) if (include_lowest and i == 0) else (c > lo)
        cond = lower & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
