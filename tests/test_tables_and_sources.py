"""Catalog tables with defaults, views, normal-form helpers, JSON and CSV
sources."""

import json
import os

from pyspark.sql import functions as F

from tessera.functions.text import decode_json, encode_json
from tessera.operators import tables


def test_ensure_table_creates_layer_and_applies_defaults(spark):
    tables.ensure_table(spark, "raw_test.deliveries", "delivery_id STRING, cost INT, status STRING",
                        defaults={"status": "'new'"})
    tables.ensure_table(spark, "raw_test.deliveries", "delivery_id STRING, cost INT, status STRING",
                        defaults={"status": "'new'"})
    spark.sql("INSERT INTO raw_test.deliveries (delivery_id, cost) VALUES ('d1', 5)")
    assert [tuple(r) for r in spark.table("raw_test.deliveries").collect()] == [("d1", 5, "new")]


def test_define_view(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string").createOrReplaceTempView("t_src")
    v = tables.define_view(spark, "t_even", "SELECT * FROM t_src WHERE id % 2 = 0")
    assert [r.v for r in v.collect()] == ["b"]
    assert spark.table("t_even").count() == 1


def test_explode_multivalued(spark):
    df = spark.createDataFrame([("c1", "+7001, +7002"), ("c2", "+7003"), ("c3", None),
                                ("c4", " , +7004,+7004")], "client string, phone string")
    got = sorted(tuple(r) for r in tables.explode_multivalued(df, "phone").collect())
    assert got == [("c1", "+7001"), ("c1", "+7002"), ("c2", "+7003"), ("c4", "+7004")]


def test_decompose_then_denormalize_restores_input(spark):
    wide = spark.createDataFrame(
        [("o1", "c1", "Ann", "Oslo", 10), ("o2", "c1", "Ann", "Oslo", 20),
         ("o3", "c2", "Bob", "Rome", 5), ("o4", "c3", "Cy", "Rome", 7), ("o5", "c3", "Cy", "Pisa", 1)],
        "order_id string, client_id string, name string, city string, total int")
    parts = tables.decompose(wide, {"client_id": ["name", "city"],
                                    "order_id": ["client_id", "total"]})
    clients, orders = parts["client_id"]["entity"], parts["order_id"]["entity"]
    assert [r.client_id for r in parts["client_id"]["violations"].collect()] == ["c3"]
    clean = wide.where(F.col("client_id") != "c3")
    back = tables.denormalize(orders, [(clients, ["client_id"])]).select(*wide.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))


def test_json_round_trip(spark):
    df = spark.createDataFrame([("temperature", 21.5, "2026-03-01T10:00:00")],
                               "type string, value double, timestamp string")
    enc = df.select(encode_json("type", "value", "timestamp").alias("j"))
    dec = enc.select(decode_json("j", df.schema).alias("r")).select("r.*")
    assert [tuple(r) for r in dec.collect()] == [tuple(r) for r in df.collect()]


def test_spread_only_when_coarse(spark):
    from tessera.sources.tables import spread
    want = spark.sparkContext.defaultParallelism
    coarse = spark.range(100).coalesce(1)
    assert spread(coarse).rdd.getNumPartitions() == want
    fine = spark.range(100).repartition(want + 2)
    assert spread(fine) is fine
    assert sorted(r.id for r in spread(coarse).collect()) == list(range(100))


def test_airline_extract_to_catalog(spark, sf0001):
    from tessera.plans import warehouse
    from tessera.sources.tables import read_table
    counts = {r.table: r.rows for r in warehouse.airline_db_extract(
        spark, sf0001, database="airline_copy").collect()}
    assert counts["flights"] == read_table(spark, sf0001, "flights").count()
    assert spark.table("airline_copy.seats").count() == counts["seats"] > 0
