"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node of ``links`` (columns a and b) that isn't a root itself.

    In each step all larger neighbours of a node, then all smaller ones, are
    linked to the smallest node around it instead, until every link points to
    a root. Steps grow with the logarithm of the longest path. Each is written
    to the shared folder, so a lost executor costs one step at most.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, step = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).distinct()
        links.write.parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
