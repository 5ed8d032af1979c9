"""Session statistics: events per session, cleaning, summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_event_counts(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """``(session_id, duration_sec, event_count)``: one row per session
    (a repeated session id keeps its largest duration), 0 without events;
    events of unknown sessions add nothing. Events are counted per session
    before the join, so the join sees one row per session on both sides."""
    one = sessions.groupBy("session_id").agg(F.max("duration_sec").alias("duration_sec"))
    counts = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("event_count"))
    return (one.join(counts, "session_id", "left")
            .select("session_id", F.col("duration_sec").cast("long"),
                    F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")))


def filter_positive(df: DataFrame, cols=("duration_sec", "event_count")) -> DataFrame:
    """Rows where every column in ``cols`` is above 0."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def session_summary(stats: DataFrame) -> DataFrame:
    """One row: mean duration and mean event count (NULL on no sessions)."""
    return stats.agg(F.avg(F.col("duration_sec").cast("double")).alias("avg_duration_sec"),
                     F.avg(F.col("event_count").cast("double")).alias("avg_event_count"))
