"""The customer segments mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.segments import customer_segments
from tessera.operators.tables import VersionedTable
from tessera.session import scratch_path
from tessera.sources.tables import read_tables


def run_customer_segments(spark: SparkSession, customers: DataFrame, orders: DataFrame, ns: str) -> DataFrame:
    """Replace the mart ``ns/data_mart/customer_segments`` and return it."""
    return VersionedTable(spark, f"{ns}/data_mart/customer_segments").replace(customer_segments(customers, orders))


def customer_segments_mart(spark: SparkSession, data_dir: str, ns: str | None = None) -> DataFrame:
    """Customers per combination of recency, frequency and order value scores."""
    mart = run_customer_segments(spark, *read_tables(spark, data_dir, "customer", "orders"), ns or scratch_path(spark, "segments"))
    return mart.select("segment_name", "criteria", "customer_count")


# Ranks over all customers give the same scores as counts of smaller values.
CUSTOMER_SEGMENTS_SQL = """
WITH a AS (
  SELECT o_custkey, max(o_orderdate) AS r, count(*) AS f,
    sum(coalesce(CAST(round(o_totalprice, 2) AS DECIMAL(18,2)), 0)) AS m
  FROM orders WHERE o_orderdate IS NOT NULL AND o_custkey IN (SELECT c_custkey FROM customer) GROUP BY 1),
s AS (
  SELECT 1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS r,
    1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER () AS f,
    1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER () AS m
  FROM a)
SELECT 'R' || r || 'F' || f || 'M' || m AS segment_name,
  'Orders are recent: level ' || r || ' of 5, frequent: level ' || f || ' of 5, high in value: level ' || m || ' of 5' AS criteria,
  count(*) AS customer_count
FROM s GROUP BY r, f, m
"""
