"""Space capsules: landed JSON payloads into a table, and a report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import new_rows
from tessera.sources.text import read_json_records
from tessera.sources.writers import append_rows

PAYLOAD = "capsule_serial long, type string, original_launch timestamp_ntz, reuse_count int"


def capsule_report(capsules: DataFrame) -> DataFrame:
    """Per type: capsules, those without a launch, first and last launch, and
    mean reuse. Capsules without a type are in no row."""
    return capsules.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count("*").alias("capsules"), F.count_if(F.col("original_launch").isNull()).alias("without_launch"),
        F.min("original_launch").alias("first_launch"), F.max("original_launch").alias("last_launch"),
        F.avg(F.col("reuse_count").cast("double")).alias("avg_reuse_count"))


def run_capsule_report(spark: SparkSession, payloads: str, ns: str) -> DataFrame:
    """Add the capsules in ``payloads``, files holding one JSON array each, to
    the table ``ns/raw/capsules``, unless their serial is stored already. Those
    without a launch are listed in ``ns/reports/unlaunched``, replaced by each
    run. Returns the report over the whole table."""
    table = f"{ns}/raw/capsules"
    append_rows(spark.createDataFrame([], PAYLOAD), table)  # so that the first run has something to compare with
    landed = read_json_records(spark, payloads, PAYLOAD).select("capsule_serial", "type", "original_launch", "reuse_count")
    append_rows(new_rows(landed, spark.read.schema(PAYLOAD).parquet(table), "capsule_serial"), table)
    capsules = spark.read.schema(PAYLOAD).parquet(table)
    capsules.where("original_launch IS NULL").write.mode("overwrite").parquet(f"{ns}/reports/unlaunched")
    return capsule_report(capsules)
