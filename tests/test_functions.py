"""Column helpers on hand-built rows, edge values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import (band, delay_minutes, delay_seconds, format_ts, month_of,
                               parse_ts, percent, weekday0, yyyymm)


def test_percent_and_band(spark):
    df = spark.createDataFrame([(1, 3), (None, 4), (2, 0), (50, 8)], "part long, whole long")
    got = [r[0] for r in df.select(percent("part", "whole", 1, "decimal(6,1)")).collect()]
    assert got == [Decimal("33.3"), Decimal("0.0"), None, Decimal("625.0")]
    bands = [(1, 9, "1-9"), (10, 29, "10-29"), (50, None, "50+")]
    vals = spark.createDataFrame([(v,) for v in (0, 1, 9, 10, 30, 50, 99, None)], "d int")
    assert [r[0] for r in vals.select(band("d", bands, "unknown")).collect()] == [
        "unknown", "1-9", "1-9", "10-29", "unknown", "50+", "50+", "unknown"]


def test_dates_and_delays(spark):
    rows = [(dt.datetime(2026, 1, 4, 10, 0), dt.datetime(2026, 1, 4, 10, 0, 30, 500000)),
            (dt.datetime(2026, 1, 10, 10, 0), dt.datetime(2026, 1, 10, 9, 58, 30)),
            (dt.datetime(2025, 12, 31, 23, 0), None)]
    df = spark.createDataFrame(rows, "planned timestamp_ntz, actual timestamp_ntz")
    got = df.select(weekday0("planned"), month_of("planned"), yyyymm("planned"),
                    delay_seconds("actual", "planned"), delay_minutes("actual", "planned"),
                    format_ts("actual")).collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 202601, Decimal("30.500000"), 1, "2026-01-04 10:00:30"),
        (6, 1, 202601, Decimal("-90.000000"), -2, "2026-01-10 09:58:30"),
        (3, 12, 202512, None, None, None)]


def test_parse_ts_is_strict(spark):
    texts = ["2026-03-01T10:00:00", "2026-03-01T10:00:00.123456", "2026-03-01T10:00:00.1234567",
             "2026-03-01 10:00:00", "2026-02-30T10:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ts("t")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 0, 0, 123456),
                   None, None, None, None, None]
