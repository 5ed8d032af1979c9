"""Promo-code statistics: discount bands and validity on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.binning import band
from tessera.functions.numeric import round_ratio

# Discount bands, inclusive, first match wins; anything else is "unknown".
DISCOUNT_BANDS = [(1, 9, "1-9"), (10, 29, "10-29"), (30, 49, "30-49"), (50, None, "50+")]


def discount_band_stats(promocodes: DataFrame) -> DataFrame:
    """Per band: codes, largest and smallest discount, codes with a limit.
    ``promocodes``: discount_percent int, max_uses int (NULL: unlimited)."""
    return (promocodes.withColumn("band", band("discount_percent", DISCOUNT_BANDS, "unknown"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("codes"),
                                 F.max("discount_percent").alias("max_discount"),
                                 F.min("discount_percent").alias("min_discount"),
                                 F.count("max_uses").alias("limited")))


def validity_status(as_of) -> F.Column:
    """active (both ends inclusive), expired, not_yet_active, unknown --
    tested in that order; dates compared as calendar days."""
    day = F.lit(as_of).cast("date")
    start, end = F.col("valid_from").cast("date"), F.col("valid_to").cast("date")
    return (F.when((start <= day) & (day <= end), "active")
            .when(end < day, "expired")
            .when(start > day, "not_yet_active")
            .otherwise("unknown"))


def validity_stats(promocodes: DataFrame, as_of: str = "1998-01-01") -> DataFrame:
    """Per status on day ``as_of``: codes, mean discount (2 dp), limited."""
    return (promocodes.withColumn("status", validity_status(as_of))
            .groupBy("status").agg(F.count(F.lit(1)).alias("codes"),
                                   round_ratio(F.sum("discount_percent"),
                                               F.count("discount_percent"), 2,
                                               "decimal(6,2)").alias("avg_discount"),
                                   F.count("max_uses").alias("limited")))
