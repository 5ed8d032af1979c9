"""Tables and streams that are stored in parts, reloaded or interrupted."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.tables import VersionedTable
from tessera.sources.schemas import SENSOR_MESSAGES
from tessera.sources.tables import read_if_stored
from tessera.streaming import landing, sensors


def _messages(spark, payloads):
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, payload string")
    made = {"value": F.col("payload").cast("binary"), "offset": F.col("offset")}
    return rows.select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SENSOR_MESSAGES))


GOOD = '{"type":"temperature","value":1.5,"timestamp":"2026-03-01T00:00:00"}'


def test_whole_payload_must_be_one_object(spark):
    bad = [GOOD + " x", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "] }", GOOD + "} {", "[" + GOOD + "]", "1", "", "{"]
    found = sensors.decode(_messages(spark, [GOOD, " " + GOOD + "\n", *bad])).orderBy("offset").collect()
    assert [r["reason"] for r in found] == [None, None] + ["bad_json"] * len(bad)


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_out):
    table = spark.read.parquet(f"{sf0001}/sensor_messages.parquet")
    table.repartition(5).write.parquet(f"{tmp_out}/in/sensor_messages.parquet")
    counts = []
    for name, source in (("file", sf0001), ("folder", f"{tmp_out}/in")):
        stream = sensors.read_messages(spark, source)
        sensors.sink_readings(stream, "humidity", f"{tmp_out}/{name}", f"{tmp_out}/{name}-state").awaitTermination()
        counts.append(spark.read.parquet(f"{tmp_out}/{name}").count())
    assert counts[0] == counts[1] > 0


def test_interrupted_version_leaves_the_one_before(spark, tmp_out, monkeypatch):
    table = VersionedTable(spark, tmp_out)
    table.replace(spark.range(3))

    def broken(*args, **options):
        raise OSError("made up: the write of the pointer stops")

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", broken)
        with pytest.raises(OSError):
            table.replace(spark.range(5))
    assert table.read().count() == 3
    assert table.replace(spark.range(7)).count() == table.read().count() == 7


def test_rows_of_a_key_with_a_blank_are_shown(spark, tmp_out):
    spark.createDataFrame([(1,), (2,)], "id int").coalesce(1).write.option("header", True).csv(f"{tmp_out}/store/a b")
    landing.ingest_new_objects(spark, f"{tmp_out}/store", "id int", f"{tmp_out}/rows", f"{tmp_out}/ledger")
    assert landing.loaded_rows(spark, f"{tmp_out}/rows", f"{tmp_out}/ledger").count() == 2


def test_objects_are_loaded_in_parts_that_each_count(spark, tmp_out):
    spark.range(7).withColumn("x", F.lit("x")).repartition(7, "id").write.option("header", True).csv(f"{tmp_out}/store")
    args = (spark, f"{tmp_out}/store", "id int, x string", f"{tmp_out}/rows", f"{tmp_out}/ledger")
    files = landing.list_objects(spark, f"{tmp_out}/store").count()
    assert landing.ingest_new_objects(*args, keys_per_load=2).count() == files > 2
    assert landing.loaded_rows(spark, f"{tmp_out}/rows", f"{tmp_out}/ledger").count() == 7
    assert landing.ingest_new_objects(*args).count() == 0


def test_a_broken_table_is_not_taken_for_a_missing_one(spark, tmp_out):
    assert read_if_stored(spark, f"{tmp_out}/none") is None
    with open(f"{tmp_out}/broken.parquet", "w") as file:
        file.write("no table")
    with pytest.raises(Exception):
        read_if_stored(spark, f"{tmp_out}/broken.parquet").count()
