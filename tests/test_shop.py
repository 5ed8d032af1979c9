"""Shop detail layer and marts against expected-result SQL, plus job properties:
a rerun adds no detail rows and leaves the mart unchanged; valid plus
rejected rows cover the raw rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tessera.plans import shop as plans
from tests.oracle import assert_same, spark_rows

CASES = [
    ("products_detail_load", plans.PRODUCTS_DETAIL_LOAD_SQL),
    ("shop_orders_detail_load", plans.SHOP_ORDERS_DETAIL_LOAD_SQL),
    ("order_items_detail_load", plans.ORDER_ITEMS_DETAIL_LOAD_SQL),
    ("order_item_rejects", plans.ORDER_ITEM_REJECTS_SQL),
    ("order_item_constraint_audit", plans.ORDER_ITEM_CONSTRAINT_AUDIT_SQL),
    ("product_popularity", plans.PRODUCT_POPULARITY_SQL),
    ("product_surrogate_keys", plans.PRODUCT_SURROGATE_KEYS_SQL),
    ("popular_products_by_name", plans.POPULAR_PRODUCTS_BY_NAME_SQL),
    ("product_mart_refresh", plans.PRODUCT_MART_REFRESH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), sql, data_dir)


def test_rerun_adds_nothing(spark, data_root, tmp_out):
    data_dir = os.path.join(data_root, "odd")
    first = spark_rows(plans.product_mart_refresh(spark, data_dir, tmp_out))
    counts = {t: spark.read.parquet(f"{tmp_out}/dds/{t}").count()
              for t in ("products", "orders", "order_items")}
    second = spark_rows(plans.product_mart_refresh(spark, data_dir, tmp_out))
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert counts == {t: spark.read.parquet(f"{tmp_out}/dds/{t}").count()
                      for t in ("products", "orders", "order_items")}


def test_valid_plus_rejected_cover_raw(spark, data_root):
    from tessera.operators import shop as ops
    from tessera.sources.tables import read_table
    data_dir = os.path.join(data_root, "odd")
    items = read_table(spark, data_dir, "shop_order_items")
    dp = ops.detail_products(read_table(spark, data_dir, "shop_products"))
    do = ops.detail_orders(read_table(spark, data_dir, "shop_orders"))
    tagged = ops._tag_items(items, do, dp)
    assert tagged.count() == items.distinct().count()
    assert ops.item_rejects(items, do, dp).count() == tagged.where("size(reasons) > 0").count()


def test_surrogate_keys_continue(spark, tmp_out):
    # made-up product names for the test
    first = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "product_name string")
    plans.assign_product_keys(spark, first, tmp_out)
    second = spark.createDataFrame([("c",), ("a",), ("0",)], "product_name string")
    got = {r["product_name"]: r["product_key"]
           for r in plans.assign_product_keys(spark, second, tmp_out).collect()}
    assert got == {"a": 1, "b": 2, "0": 3, "c": 4}


def test_items_are_judged_before_repeats_are_removed(spark):
    from tessera.operators import shop as ops
    # made-up items with a broken id, one of them twice
    items = spark.createDataFrame([("i1", "o", "p", 1, 2.0, 2.0), ("i1", "o", "p", 1, 2.0, 2.0), ("i2", "o", "p", 1, 2.0, 2.0)],
                                  "item_id string, order_id string, product_id string, quantity int, price double, total_price double")
    orders, products = spark.createDataFrame([], "order_id string"), spark.createDataFrame([], "product_id string")
    tagged = ops.tag_items(items, orders, products)
    assert "Aggregate" not in tagged._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["item_id"] for r in ops.rejects_of(tagged).collect()) == ["i1", "i2"]


def test_landed_rows_are_read_once(spark, tmp_out):
    # made-up shop rows: repeats, nulls, ids in other case, and rows without parents
    p, o, i = (f"{n}0000000-0000-4000-8000-00000000000a" for n in "123")
    tables = [([(p, "pen"), (p, "pen"), (p.upper(), "cup"), (p, None), ("x", "pen")], "product_id string, product_name string"),
              ([(o, dt.datetime(2026, 1, 2)), (f" {o}", dt.datetime(2026, 1, 1)), (o, None), (None, None)],
               "order_id string, order_date timestamp_ntz"),
              ([(i, o, p, 2, 1.0, 2.0), (i, o, p, 2, 1.0, 2.0), (i.upper(), o, p.upper(), 1, 1.0, 1.0), (None, o, i, None, 1.0, 1.0)],
               "item_id string, order_id string, product_id string, quantity int, price double, total_price double")]
    seen = [spark.sparkContext.accumulator(0) for _ in tables]

    def watched(rows, schema, count):
        def passed(batches):
            for batch in batches:
                count.add(batch.num_rows)
                yield batch

        df = spark.createDataFrame(rows, schema)
        return df.mapInArrow(passed, df.schema)

    products, orders, items = (watched(*t, n) for t, n in zip(tables, seen, strict=True))
    found = [plans.load_detail_products(spark, products, tmp_out), plans.load_detail_orders(spark, orders, tmp_out),
             plans.load_detail_items(spark, items, tmp_out)]
    assert [n.value for n in seen] == [5, 4, 4]
    assert [[tuple(r) for r in t.collect()] for t in found] == [
        [(p, "cup")], [(o, dt.datetime(2026, 1, 1))], [(i, o, p, 1, Decimal("1.00"), Decimal("1.00"))]]
    rejects = spark.read.parquet(f"{tmp_out}/dds/rejects/order_items").collect()
    assert [r["reasons"] for r in rejects] == [["bad_item_id", "missing_quantity", "unknown_product"]]


def test_rows_kept_by_the_caller_stay_kept(spark, tmp_out):
    orders = spark.createDataFrame([("x", None)], "order_id string, order_date timestamp_ntz")  # made up
    plans.load_detail_orders(spark, orders, f"{tmp_out}/a")
    assert not orders.storageLevel.useMemory
    orders.persist()
    plans.load_detail_orders(spark, orders, f"{tmp_out}/b")
    assert orders.storageLevel.useMemory
    orders.unpersist()
