"""Date and time Column helpers (zone-less timestamps)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(col) -> Column:
    """Month number 1-12; the same month of different years is one value."""
    return F.month(_col(col))


def weekday0(col) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_col(col)) - 1


def yyyymm(col) -> Column:
    """Year-month as an integer, e.g. 202507."""
    c = _col(col)
    return F.year(c) * 100 + F.month(c)


def delay_micros(actual, planned) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(planned), _col(actual))


def delay_seconds(actual, planned, out_type: str = "decimal(18,6)") -> Column:
    """Signed ``actual - planned`` in seconds with the microseconds as
    fraction; NULL when either side is NULL."""
    us = delay_micros(actual, planned)
    return (us.cast("decimal(38,0)") / F.lit(1_000_000)).cast(out_type)


def delay_minutes(actual, planned) -> Column:
    """Signed delay in whole minutes, rounded half away from zero."""
    from tessera.functions.numeric import round_ratio
    return round_ratio(delay_micros(actual, planned), F.lit(60_000_000), 0,
                       "decimal(38,0)").cast("int")


def parse_ts(col) -> Column:
    """Strict ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` text -> ``timestamp_ntz``;
    NULL for anything else."""
    c = _col(col)
    return F.when(c.rlike(ISO_TS_PATTERN), c.try_cast("timestamp_ntz"))


def format_ts(col) -> Column:
    """Second-precision text."""
    return F.date_format(_col(col), "yyyy-MM-dd HH:mm:ss")
