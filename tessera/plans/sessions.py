"""Session statistics job: count, clean, stage, append a summary row.

Layout of a namespace folder ``ns``: ``ns/stage/session_stats`` (one stage
table, replaced on each run by writing a new version and moving its
pointer) and ``ns/mart/session_summary`` (one row appended per run, with
its run id and time)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sessions as ops
from tessera.operators.tables import VersionedTable


def run_session_summary(spark: SparkSession, sessions: DataFrame, events: DataFrame,
                        ns: str, run_id: str | None = None) -> DataFrame:
    """``sessions(session_id, duration_sec)``, ``events(session_id)`` ->
    stage of kept session stats (duration and events above 0) -> one summary
    row appended to the mart. Returns this run's summary row."""
    run_id = run_id or uuid.uuid4().hex
    stats = ops.filter_positive(ops.session_event_counts(sessions, events))
    stage = VersionedTable(spark, f"{ns}/stage/session_stats")
    staged = stage.replace(stats)
    summary = ops.session_summary(staged).select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("computed_at"),
        "avg_duration_sec", "avg_event_count")
    summary.write.mode("append").parquet(f"{ns}/mart/session_summary")
    return (spark.read.parquet(f"{ns}/mart/session_summary")
            .where(F.col("run_id") == run_id).select("avg_duration_sec", "avg_event_count"))
