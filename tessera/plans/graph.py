"""Bank graph export job: build the graph from transaction records, flatten
customer -> transaction -> bank paths and insert unseen transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as ops
from tessera.operators.tables import first_per_key, new_rows
from tessera.sources.tables import read_if_stored


def run_graph_export(spark: SparkSession, records: DataFrame, target: str,
                     order: str = "created_at") -> DataFrame:
    """Records -> graph -> flat rows; transaction ids not yet in ``target``
    are appended. Returns the target table."""
    flat = ops.flatten_transactions(ops.build_transaction_graph(records, order))
    # one row per transaction, also where its records name several accounts or banks
    flat = first_per_key(flat, "transaction_id", "account_number").select(*flat.columns)
    stored = read_if_stored(spark, target)
    fresh = flat if stored is None else new_rows(flat, stored, "transaction_id")
    fresh.write.mode("append").parquet(target)
    return spark.read.parquet(target)
