"""Sensor decoding, routing and stream consumers against expected-result SQL;
restarting a consumer on its checkpoint adds no rows; hand-made messages
cover each malformed reason."""

import os

import pytest

from tessera.plans import sensors as plans
from tessera.streaming import sensors as s
from tests.oracle import assert_same

CASES = [
    ("sensor_stream_routing", plans.SENSOR_STREAM_ROUTING_SQL),
    ("temperature_readings", plans.TEMPERATURE_READINGS_SQL),
    ("humidity_readings", plans.HUMIDITY_READINGS_SQL),
    ("sensor_malformed_messages", plans.SENSOR_MALFORMED_MESSAGES_SQL),
    ("sensor_topic_routing", plans.SENSOR_TOPIC_ROUTING_SQL),
    ("sensor_message_type_counts", plans.SENSOR_MESSAGE_TYPE_COUNTS_SQL),
    ("sensor_late_readings", plans.SENSOR_LATE_READINGS_SQL),
    ("sensor_daily_stats", plans.SENSOR_DAILY_STATS_SQL),
    ("sensor_two_hop_load", plans.SENSOR_TWO_HOP_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), sql, data_dir,
                ordered=name == "sensor_message_type_counts")


def test_restart_adds_nothing(spark, sf0001, tmp_out):
    first = plans.temperature_readings(spark, sf0001, tmp_out).count()
    again = plans.temperature_readings(spark, sf0001, tmp_out).count()
    assert first == again > 0


def test_reasons_on_hand_made_messages(spark):
    # made-up sensor payloads for the test
    payloads = [
        b'{"type": "temperature", "value": 21.5, "timestamp": "2026-03-01T10:00:00.123456"}',
        b'{"type": "humidity", "value": "40.0", "timestamp": "2026-03-01T10:00:00"}',
        b'{"type": "humidity", "value": 40.0, "timestam',
        b'[1, 2]',
        b'{"type": "temperature", "value": null, "timestamp": "2026-03-01T10:00:00"}',
        b'{"type": "temperature", "timestamp": "2026-03-01T10:00:00"}',
        b'{"type": "temperature", "value": "warm", "timestamp": "2026-03-01T10:00:00"}',
        b'{"type": "temperature", "value": true, "timestamp": "2026-03-01T10:00:00"}',
        b'{"type": "temperature", "value": 1.0, "timestamp": "2026-03-01 10:00:00"}',
        b'{"type": "temperature", "value": 1.0, "timestamp": "2026-02-30T10:00:00"}',
        b'{"type": "pressure", "value": 733.1, "timestamp": "2026-03-01T10:00:00"}',
        b'{"type": "humidity ", "value": 1.0, "timestamp": "2026-03-01T10:00:00"}',
    ]
    rows = [(None, p, "raw_data", 0, i, None, 0) for i, p in enumerate(payloads)]
    from tessera.sources.schemas import SENSOR_MESSAGES
    d = s.decode(spark.createDataFrame(rows, SENSOR_MESSAGES))
    got = {r["offset"]: (r["message_type"], r["reason"]) for r in d.collect()}
    assert [got[i][1] for i in range(len(payloads))] == [
        None, None, "bad_json", "bad_json", "missing_field", "missing_field", "bad_value",
        "bad_value", "bad_timestamp", "bad_timestamp", None, None]
    kinds = {r["offset"]: r["reading_type"] for r in s.readings(d).collect()}
    assert kinds == {0: "temperature", 1: "humidity"}


def test_incremental_runs_neither_lose_nor_repeat(spark, sf0001, tmp_out):
    from pyspark.sql import functions as F
    from tessera.sources.tables import read_table
    msgs = read_table(spark, sf0001, "sensor_messages")
    cut = msgs.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    early, late = msgs.where(F.col("timestamp") <= cut), msgs.where(F.col("timestamp") > cut)
    early.coalesce(1).write.parquet(f"{tmp_out}/topic/part1")
    land = f"{tmp_out}/topic"

    def consume():
        stream = spark.readStream.schema(msgs.schema).option("recursiveFileLookup", True) \
            .parquet(land)
        s.sink_readings(stream, "humidity", f"{tmp_out}/hum", f"{tmp_out}/ckpt").awaitTermination()
        return spark.read.parquet(f"{tmp_out}/hum")

    first = consume().count()
    late.coalesce(1).write.parquet(f"{tmp_out}/topic/part2")
    both = consume()
    expected = s.readings(s.decode(msgs), ("humidity",))
    assert 0 < first < both.count() == expected.count()
    assert both.select("partition", "offset").distinct().count() == both.count()


def test_two_hops_go_on_where_they_stopped(spark, sf0001, tmp_out):
    from pyspark.sql import functions as F
    from tessera.sources.tables import read_table
    messages = read_table(spark, sf0001, "sensor_messages")
    half = F.col("offset") % 2 == 0
    topic = f"{tmp_out}/in/sensor_messages.parquet"
    messages.where(half).coalesce(1).write.parquet(topic)
    seen = [s.run_two_hops(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect() for _ in range(2)]
    assert sorted(seen[0]) == sorted(seen[1]) and len(seen[0]) == 2
    messages.where(~half).coalesce(1).write.mode("append").parquet(topic)
    # the router stops before the consumers run: they catch up in the next run
    s.route_topics(s.read_messages(spark, f"{tmp_out}/in"), f"{tmp_out}/out/topics", f"{tmp_out}/out/_checkpoints/router").awaitTermination()
    whole = {r["topic"]: r for r in s.run_two_hops(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect()}
    want = {r["topic"]: r for r in plans.sensor_two_hop_load(spark, sf0001).collect()}
    assert whole == want and all(r["routed"] == r["stored"] + r["rejected"] > 0 for r in whole.values())
    assert whole["topic_humidity"]["routed"] > next(r["routed"] for r in seen[0] if r["topic"] == "topic_humidity")
    # a consumer opens only the files of its own topic
    part = s.read_part(spark, f"{tmp_out}/out/topics", s.ROUTED, "out_topic", "topic_humidity")
    files = part.select(F.col("_metadata.file_path").alias("f"))
    s.to_table(files, f"{tmp_out}/files", f"{tmp_out}/files_state").awaitTermination()
    assert all("out_topic=topic_humidity" in r["f"] for r in spark.read.parquet(f"{tmp_out}/files").distinct().collect())
