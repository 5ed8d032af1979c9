"""Plan shape: filters reach the Parquet scan, partitions are pruned, no
Cartesian products, and no Python evaluation in the SQL-expressible queries."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import airline, sensors, shop
from tessera.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_and_range_filters_are_pushed(spark, sf001):
    assert "EqualTo(seat_no,13A)" in _plan(airline.seat_lookup(spark, sf001))
    plan = _plan(airline.bookings_in_period(spark, sf001))
    assert "GreaterThanOrEqual(book_date" in plan and "LessThan(book_date" in plan
    assert "In(status" in _plan(airline.flights_by_status(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(airline.top_passengers(spark, sf001))
    assert "ReadSchema: struct<ticket_no:string,passenger_id:string>" in plan
    assert "contact_data" not in plan


QUERIES = [getattr(airline, n) for n in (
    "seat_class_mix", "fare_stats", "monthly_bookings", "ticket_sales_breakdown",
    "airport_delay_stats", "flight_load", "weekday_load", "route_avg_fare", "top_routes",
    "top_passengers", "passenger_boardings", "one_stop_routes", "above_average_delay",
    "ticket_legs_wide", "route_number_dependency", "passenger_phones",
    "approx_route_passengers")] + [
    shop.product_popularity, shop.popular_products_by_name, shop.order_item_constraint_audit,
    sensors.sensor_message_type_counts, sensors.sensor_late_readings]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, bad


def test_monthly_layout_prunes_partitions(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "flights")
    airline.flights_monthly_layout(spark, sf001, out).collect()
    parts = [p for p in os.listdir(out) if p.startswith("yyyymm=")]
    assert len(parts) >= 2
    back = spark.read.parquet(out).drop("yyyymm")
    source = read_table(spark, sf001, "flights")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    one = int(sorted(parts)[0].split("=")[1])
    df = spark.read.parquet(out).where(F.col("yyyymm") == one)
    assert "PartitionFilters: [isnotnull(yyyymm" in _plan(df)
    read = {r.f for r in df.select(F.input_file_name().alias("f")).distinct().collect()}
    assert read and all(f"yyyymm={one}" in f for f in read)
    for f in read:
        ids = [r.flight_id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids)


def test_seat_layout_clusters_seats(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "passes")
    back = airline.boarding_pass_seat_layout(spark, sf001, out)
    files = {r.f for r in back.where(F.col("seat_no") == "13A")
             .select(F.input_file_name().alias("f")).distinct().collect()}
    total = len([f for f in os.listdir(out) if f.endswith(".parquet")])
    assert total > 1 and len(files) <= 2
