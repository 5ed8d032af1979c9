"""Customer segments by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

MEASURES = {"recency": "recent", "frequency": "frequent", "monetary": "high in value"}
LEVELS = 5


def customer_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest date, number and total of the dated orders of known customers."""
    price = F.coalesce(F.round("o_totalprice", 2).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    per_customer = orders.where(F.col("o_orderdate").isNotNull()).groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.max("o_orderdate").alias("recency"), F.count("*").alias("frequency"), F.sum(price).alias("monetary"))
    return per_customer.join(customers.select("c_custkey"), "c_custkey", "left_semi")


def count_below(df: DataFrame, col: str) -> DataFrame:
    """For each value of ``col``, ``below``: how many rows have a smaller one.

    Equal values are counted first. The counts are sorted into ranges, summed
    within them and shifted by the totals of the ranges before, so that no task
    sees all values. They are written in between, as the ranges must not change.
    """
    path = scratch_path(df.sparkSession, f"below-{col}")
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    counts.repartitionByRange(col).withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    before = (Window.unboundedPreceding, -1)
    shift = counts.groupBy("part").agg(F.sum("n").alias("rows")).select("part", F.coalesce(
        F.sum("rows").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("shift"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy(col).rowsBetween(*before)), F.lit(0))
    return counts.withColumn("within", within).join(F.broadcast(shift), "part").select(
        col, (F.col("within") + F.col("shift")).alias("below"))


def score(activity: DataFrame, measure: str, total: int) -> Column:
    """1 to 5, by the share of rows with a smaller value. Only the lowest value
    of each score is sent to the rows."""
    share = F.lit(LEVELS) * F.col("below") / F.lit(max(total, 1)).cast("decimal(20,0)")
    lowest = count_below(activity, measure).groupBy((F.floor(share) + 1).cast("int").alias("score")).agg(
        F.min(measure).cast("string").alias("value"))
    kind = activity.schema[measure].dataType
    steps = [F.when(F.col(measure) >= F.lit(r["value"]).cast(kind), r["score"]) for r in lowest.orderBy(F.desc("score")).collect()]
    return F.coalesce(*steps, F.lit(1)).alias(measure)


def customer_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per combination of scores that occurs: ``segment_id`` (the same
    in every run), ``segment_name`` such as R5F4M3, ``criteria`` in words and
    ``customer_count``."""
    path = scratch_path(orders.sparkSession, "activity")
    customer_activity(customers, orders).write.parquet(path)
    activity = orders.sparkSession.read.parquet(path)
    total = activity.count()
    found = activity.select(*(score(activity, m, total) for m in MEASURES)).groupBy(*MEASURES).agg(F.count("*").alias("customer_count"))
    number = F.lit(1)
    for i, measure in enumerate(MEASURES):
        number = number + (F.col(measure) - 1) * LEVELS ** (len(MEASURES) - 1 - i)
    words = [F.concat(F.lit(f"{text}: level "), F.col(m), F.lit(f" of {LEVELS}")) for m, text in MEASURES.items()]
    return found.select(
        number.cast("int").alias("segment_id"),
        F.concat(*(p for m in MEASURES for p in (F.lit(m[0].upper()), F.col(m)))).alias("segment_name"),
        F.concat(F.lit("Orders are "), F.concat_ws(", ", *words)).alias("criteria"), "customer_count")
