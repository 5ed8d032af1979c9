"""Warehouse jobs on hand-built raw rows: reruns add nothing, product ids
continue densely, invalid rows are quarantined, marts are replaced."""

import os

from pyspark.sql import functions as F

from tessera.plans import sessions as session_jobs
from tessera.plans import warehouse
from tests.test_jobs import _xlsx


def _raw(spark):
    # made-up landed users and orders for the test
    users = spark.createDataFrame([
        ("u1", "Ann", "Lee", "31", "ann@mail.example", "+700", "0001"),
        ("u1", "Ann", "Lee", "31", "ann@mail.example", "+700", "0001"),
        ("u2", "Bob", "Ray", "3.0", "bob@mail.example", "+701", "0002"),
        ("u3", "Cy", None, "40", "cy@mail.example", "+702", "0003"),
        ("u" * 21, "Long", "Id", "20", "l@mail.example", "+703", "0004"),
        ("u5", "Di", "Fox", "1.5", "di@mail.example", "+704", "0005")],
        warehouse.RAW_USERS)
    orders = spark.createDataFrame([
        ("10", "Лампа", "2", "50", "100", "0001", "u1"),
        ("11", "Chair", "1", "70", "70", "0002", "u2"),
        ("11.0", "Chair", "1", "70", "70", "0002", "u2"),
        ("x1", "Desk", "1", "90", "90", "0002", "u2"),
        ("12", "Desk", "1", "90", "90", "0001", "u1")], warehouse.RAW_ORDERS)
    return users, orders


def test_customer_detail_layer(spark, tmp_out):
    users, orders = _raw(spark)
    out = warehouse.run_customer_dds(spark, users, orders, tmp_out)
    assert sorted(r.user_id for r in out["users"].collect()) == ["u1", "u2"]
    assert {r.product_name: r.product_id for r in out["products"].collect()} == {
        "Chair": 1, "Desk": 2, "Лампа": 3}
    assert sorted((r.order_id, r.product_id) for r in out["orders"].collect()) == [
        (10, 3), (11, 1), (12, 2)]
    rejects = spark.read.parquet(f"{tmp_out}/dds/rejects/users")
    assert rejects.count() == 3 and rejects.where(F.array_contains("reasons", "bad_age")).count() == 1
    # a second run with a new product adds only that product, continuing the ids
    more = spark.createDataFrame([("13", "Bed", "1", "9", "9", "0001", "u1")], warehouse.RAW_ORDERS)
    again = warehouse.run_customer_dds(spark, users, orders.unionByName(more), tmp_out)
    assert {r.product_name: r.product_id for r in again["products"].collect()} == {
        "Chair": 1, "Desk": 2, "Лампа": 3, "Bed": 4}
    assert again["orders"].count() == 4 and again["users"].count() == 2


def test_session_job_appends_one_row_per_run(spark, tmp_out):
    s = spark.createDataFrame([(1, 10), (2, 0), (3, 20)], "session_id long, duration_sec long")
    e = spark.createDataFrame([(1,), (1,), (3,), (2,)], "session_id long")
    first = session_jobs.run_session_summary(spark, s, e, tmp_out).first()
    assert (first.avg_duration_sec, first.avg_event_count) == (15.0, 1.5)
    session_jobs.run_session_summary(spark, s, e, tmp_out)
    assert spark.read.parquet(f"{tmp_out}/mart/session_summary").count() == 2
    from tessera.operators.tables import VersionedTable
    stage = VersionedTable(spark, f"{tmp_out}/stage/session_stats")
    assert stage.read().count() == 2 and stage.path.split("/")[-1].startswith("v000002")


def test_orders_without_an_id_count_once_each(spark, tmp_out):
    # made-up workbooks; two orders lack an id and are otherwise alike
    books = {"users": [["name", "surname", "city", "age", "card"], ["Ann", "Lee", "Oslo", 30, "0001"]],
             "orders": [["id", "name", "quantity", "price", "total_price", "card"], [1, "lamp", 1, 10, 10, "0001"],
                        [None, "desk", 1, 20, 20, "0001"], [None, "desk", 1, 20, 20, "0001"]]}
    for name, rows in books.items():
        with open(f"{tmp_out}/{name}.xlsx", "wb") as fh:
            fh.write(_xlsx(rows))
    paths = {name: f"{tmp_out}/{name}.xlsx" for name in books}
    for _ in range(2):  # the second run loads the same workbooks again
        mart = warehouse.run_spend_mart(spark, paths, f"{tmp_out}/ns")
        assert [str(r.total_price) for r in mart.collect()] == ["50.00"]


def test_raw_orders_are_read_once(spark, tmp_out):
    # made-up users and orders; the last order has a broken quantity
    seen = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    users = spark.createDataFrame([("u1", "Ann", "Lee", "30", "a@mail.example", "+7", "01")], warehouse.RAW_USERS)
    orders = spark.createDataFrame([("1", "pen", "2", "3", "6", "01", "u1"), ("2", "cup", "x", "3", "6", "01", "u1")],
                                   warehouse.RAW_ORDERS)
    out = warehouse.run_customer_dds(spark, users, orders.mapInArrow(passed, orders.schema), tmp_out)
    assert [r["order_id"] for r in out["orders"].collect()] == [1] and seen.value == 2
