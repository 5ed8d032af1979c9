"""Exact rounding half away from zero.

Averages and percentages are computed with integer division on exact sums
and counts, so a value that lies exactly on a rounding tie (10.015 -> 10.02)
is never pushed to the wrong side by an intermediate fixed-scale or binary
floating-point result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscale(k: Column, scale: int, out_type: str) -> Column:
    """Integer ``k`` counted in units of 10**-scale, as a decimal."""
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (k.cast("decimal(38,0)") * unit).cast(out_type)


def round_ratio(num, den, scale: int, out_type: str) -> Column:
    """``num / den`` for integral (or exact decimal) operands, rounded to
    ``scale`` places half away from zero; NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    factor = 10 ** scale
    twice = F.abs(num) * F.lit(2 * factor)
    k = F.signum(num).cast("long") * F.call_function("div", twice + den, den * F.lit(2))
    return F.when(den != 0, _unscale(k, scale, out_type))


def rounded_mean(col, scale: int = 2, out_type: str = "decimal(14,2)") -> Column:
    """Aggregate: mean of an exact (integer or decimal) column, NULLs
    skipped, rounded half away from zero; NULL over no values."""
    c = _col(col)
    return round_ratio(F.sum(c), F.count(c), scale, out_type)


def round_half_up(col, scale: int, out_type: str | None = None) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    r = F.round(_col(col), scale)
    return r.cast(out_type) if out_type else r


def percent(part, whole, scale: int = 2, out_type: str = "decimal(8,2)") -> Column:
    """``part * 100 / whole`` rounded half away from zero; a missing part
    counts as 0."""
    return round_ratio(F.coalesce(_col(part), F.lit(0)) * F.lit(100), _col(whole),
                       scale, out_type)
