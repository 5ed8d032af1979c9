"""Sensor topic queries over a folder holding ``sensor_messages.parquet``.

Stream queries consume the folder as a file stream (the same code reads a
Kafka topic), write to append-only tables with one checkpoint per consumer,
and return the tables read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table, spread
from tessera.streaming import sensors as s


def _decoded(spark, data_dir):
    # every message is parsed; spread the rows when the scan is coarse
    return s.decode(spread(read_table(spark, data_dir, "sensor_messages")))


def sensor_stream_routing(spark: SparkSession, data_dir: str,
                          target: str | None = None) -> DataFrame:
    """Whole sensor job; returns temperature and humidity readings together."""
    target = target or scratch_path(spark, "sensor_job")
    paths = s.run_sensor_pipeline(spark, data_dir, target)
    parts = [spark.read.parquet(paths[t]).select(
        "partition", "offset", F.lit(t).alias("reading_type"), "reading_ts", "value")
        for t in s.READING_TYPES]
    return parts[0].unionByName(parts[1])


def _consume(spark, data_dir, reading_type, target):
    target = target or scratch_path(spark, f"{reading_type}_consumer")
    q = s.sink_readings(s.read_messages(spark, data_dir), reading_type, f"{target}/table",
                        f"{target}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{target}/table").select("partition", "offset", "reading_ts",
                                                        "value")


def temperature_readings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Temperature readings table fed by its stream consumer."""
    return _consume(spark, data_dir, "temperature", target)


def humidity_readings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Humidity readings table fed by its stream consumer."""
    return _consume(spark, data_dir, "humidity", target)


def sensor_malformed_messages(spark: SparkSession, data_dir: str,
                              target: str | None = None) -> DataFrame:
    """Quarantine table of undecodable messages, fed by a stream."""
    target = target or scratch_path(spark, "sensor_quarantine")
    s.sink_malformed(s.read_messages(spark, data_dir), f"{target}/table",
                     f"{target}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{target}/table").select("partition", "offset", "payload", "reason")


def sensor_topic_routing(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages routed to per-type topics (a sink partitioned by topic)."""
    target = target or scratch_path(spark, "sensor_router")
    s.route_topics(s.read_messages(spark, data_dir), f"{target}/topics",
                   f"{target}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{target}/topics").select("partition", "offset", "out_topic",
                                                         "value")


def sensor_message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per payload type, unreadable ones under NULL."""
    return s.type_counts(_decoded(spark, data_dir))


def sensor_late_readings(spark: SparkSession, data_dir: str, lag_seconds: float = 300.0) -> DataFrame:
    """Readings delivered more than ``lag_seconds`` after their payload time."""
    return s.late_readings(_decoded(spark, data_dir), lag_seconds)


_DECODED = r"""
m AS (SELECT "partition", "offset", "timestamp" AS broker_ts, value AS raw_value,
        decode(value) AS payload FROM sensor_messages),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     THEN payload::JSON END AS js FROM m),
f AS (SELECT *, json_type(js, '$.type') AS t_kind, json_type(js, '$.value') AS v_kind,
        json_type(js, '$.timestamp') AS ts_kind, json_extract_string(js, '$.type') AS t_text,
        json_extract_string(js, '$.value') AS v_text, json_extract_string(js, '$.timestamp') AS ts_text
      FROM j),
d AS (
  SELECT "partition", "offset", broker_ts, raw_value, payload,
    CASE WHEN t_kind = 'VARCHAR' THEN t_text END AS message_type,
    CASE WHEN js IS NULL THEN 'bad_json'
         WHEN coalesce(t_kind, 'NULL') = 'NULL' OR coalesce(v_kind, 'NULL') = 'NULL'
              OR coalesce(ts_kind, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN NOT (v_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                   OR (v_kind = 'VARCHAR' AND regexp_full_match(v_text, '[+-]?\d+(\.\d+)?')))
              THEN 'bad_value'
         WHEN NOT (ts_kind = 'VARCHAR'
                   AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   AND try_cast(ts_text AS TIMESTAMP) IS NOT NULL) THEN 'bad_timestamp'
    END AS reason,
    try_cast(ts_text AS TIMESTAMP) AS reading_ts,
    try_cast(v_text AS DOUBLE) AS reading_value
  FROM f),
r AS (SELECT "partition", "offset", message_type AS reading_type, reading_ts, reading_value AS value,
        broker_ts FROM d
      WHERE reason IS NULL AND message_type IN ('temperature', 'humidity'))
"""

SENSOR_STREAM_ROUTING_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", reading_type, reading_ts, value FROM r
"""

TEMPERATURE_READINGS_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", reading_ts, value FROM r WHERE reading_type = 'temperature'
"""

HUMIDITY_READINGS_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", reading_ts, value FROM r WHERE reading_type = 'humidity'
"""

SENSOR_MALFORMED_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", payload, reason FROM d WHERE reason IS NOT NULL
"""

SENSOR_TOPIC_ROUTING_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", 'topic_' || message_type AS out_topic, raw_value AS value
FROM d WHERE message_type IN ('temperature', 'humidity')
"""

SENSOR_MESSAGE_TYPE_COUNTS_SQL = f"""WITH {_DECODED}
SELECT message_type, count(*) AS messages FROM d GROUP BY 1
ORDER BY messages DESC, message_type NULLS LAST
"""

SENSOR_LATE_READINGS_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", reading_type, reading_ts, broker_ts,
  (epoch_us(broker_ts) - epoch_us(reading_ts)) / 1000000.0 AS lag_seconds
FROM r WHERE epoch_us(broker_ts) - epoch_us(reading_ts) > 300000000
"""


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per type and day with their range and mean."""
    return s.daily_reading_stats(_decoded(spark, data_dir))


SENSOR_DAILY_STATS_SQL = f"""WITH {_DECODED}
SELECT reading_type, CAST(reading_ts AS DATE) AS day, count(*) AS readings,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM r GROUP BY 1, 2
"""


def sensor_two_hop_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages per topic after a router and a consumer for each topic."""
    return s.run_two_hops(spark, data_dir, target or scratch_path(spark, "two_hops"))


SENSOR_TWO_HOP_LOAD_SQL = f"""WITH {_DECODED}
SELECT 'topic_' || message_type AS topic, count(*) AS routed, count(*) FILTER (WHERE reason IS NULL) AS stored,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  min(reading_ts) FILTER (WHERE reason IS NULL) AS first_reading, max(reading_ts) FILTER (WHERE reason IS NULL) AS last_reading
FROM d WHERE message_type IN ('temperature', 'humidity') GROUP BY 1
"""
