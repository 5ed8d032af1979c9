"""Rows that repeat a document, such as a part that was loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id`` and ``text``; any one of the
    rows that repeat both stays. Only repeated rows are shuffled and stored."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "repeats")
    key = F.xxhash64("doc_id", "text")
    docs.groupBy(key.alias("_key")).agg(F.count("*").alias("n")).where("n > 1").select("_key").write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    if keys.isEmpty():
        return docs
    keyed = docs.withColumn("_key", key)
    keyed.join(keys, "_key", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns).write.parquet(f"{path}/rows")
    return keyed.join(keys, "_key", "left_anti").select(*docs.columns).unionByName(spark.read.parquet(f"{path}/rows"))
