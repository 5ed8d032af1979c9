"""Shop jobs: raw landing tables -> validated detail layer -> product marts.

Layout of a namespace folder ``ns``::

    ns/dds/products, ns/dds/orders, ns/dds/order_items      append-only detail tables
    ns/dds/rejects/<table>/run_id=<id>                      quarantined rows with reasons
    ns/dds/product_keys                                     surrogate keys of product names
    ns/data_mart/dm_product_popularity/{versions,current}   upserted mart

Detail tables only ever receive ids they do not hold yet, so a rerun on
the same input adds nothing; the mart is upserted by product id into a new
version folder and a one-row pointer is moved, so a reader never sees a
half-written mart and no path is overwritten while it is being read.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import shop as ops
from tessera.operators import tables as tbl
from tessera.session import scratch_path
from tessera.sources.tables import read_if_stored, read_table, spread

_RX = r"'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"


def _append_new(spark: SparkSession, incoming: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows whose key is not stored at ``path`` yet; return the table."""
    stored = read_if_stored(spark, path)
    fresh = incoming if stored is None else tbl.new_rows(incoming, stored, key)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _quarantine(rejects: DataFrame, ns: str, table: str, run_id: str) -> None:
    rejects.write.mode("append").parquet(f"{ns}/dds/rejects/{table}/run_id={run_id}")


@contextlib.contextmanager
def _read_once(rows: DataFrame):
    """``rows`` for several uses inside the block, computed for the first of
    them only. Rows that the caller keeps already stay kept."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def load_detail_products(spark: SparkSession, raw_products: DataFrame, ns: str,
                         run_id: str | None = None) -> DataFrame:
    """Validate raw products, quarantine rejects, append new product ids."""
    run_id = run_id or uuid.uuid4().hex
    with _read_once(raw_products) as raw:
        _quarantine(ops.product_rejects(raw), ns, "products", run_id)
        return _append_new(spark, ops.detail_products(raw), f"{ns}/dds/products", "product_id")


def load_detail_orders(spark: SparkSession, raw_orders: DataFrame, ns: str,
                       run_id: str | None = None) -> DataFrame:
    """Validate raw orders, quarantine rejects, append new order ids."""
    run_id = run_id or uuid.uuid4().hex
    with _read_once(raw_orders) as raw:
        _quarantine(ops.order_rejects(raw), ns, "orders", run_id)
        return _append_new(spark, ops.detail_orders(raw), f"{ns}/dds/orders", "order_id")


def load_detail_items(spark: SparkSession, raw_items: DataFrame, ns: str,
                      run_id: str | None = None) -> DataFrame:
    """Validate raw items against the stored detail orders and products
    (so load those first), quarantine rejects, append new item ids."""
    run_id = run_id or uuid.uuid4().hex
    orders = spark.read.parquet(f"{ns}/dds/orders")
    products = spark.read.parquet(f"{ns}/dds/products")
    # rules are evaluated once; rejects and detail rows both read the result
    with _read_once(ops.tag_items(raw_items, orders, products)) as tagged:
        _quarantine(ops.rejects_of(tagged), ns, "order_items", run_id)
        return _append_new(spark, ops.detail_of(tagged), f"{ns}/dds/order_items", "item_id")


def refresh_popularity_mart(spark: SparkSession, ns: str) -> DataFrame:
    """Upsert product popularity computed over the whole detail layer into
    the mart by product id, keeping mart-only rows."""
    items = spark.read.parquet(f"{ns}/dds/order_items")
    products = spark.read.parquet(f"{ns}/dds/products")
    fresh = ops.product_popularity(items, products)
    mart = tbl.VersionedTable(spark, f"{ns}/data_mart/dm_product_popularity")
    if mart.path is None:
        return mart.replace(fresh)
    return mart.replace(tbl.upsert(mart.read(), fresh, "product_id"))


def refresh_sales_stats(spark: SparkSession, ns: str) -> DataFrame:
    """Update the sales statistics mart from the whole detail layer: per day
    its sales and best product. A stored day keeps its ``stat_id``."""
    items, orders = spark.read.parquet(f"{ns}/dds/order_items"), spark.read.parquet(f"{ns}/dds/orders")
    mart = tbl.VersionedTable(spark, f"{ns}/data_mart/dm_sales_stats")
    stored = None if mart.path is None else mart.read()
    # both the ids and the mart's rows are made from the days, which have few rows
    with tbl.staging_table(spark, ops.daily_sales(items, orders), "daily_sales") as fresh:
        ids = tbl.assign_keys(fresh, stored, "period", "stat_id")
        if stored is None:
            return mart.replace(fresh.join(ids, "period"))
        ids = ids.unionByName(stored.select("period", "stat_id"))
        return mart.replace(tbl.upsert(stored, fresh.join(ids, "period").select(*stored.columns), "period"))


def run_sales_stats(spark: SparkSession, raw_products: DataFrame, raw_orders: DataFrame,
                    raw_items: DataFrame, ns: str) -> DataFrame:
    """Load the detail layer (parents first), then the sales statistics mart."""
    load_detail_products(spark, raw_products, ns)
    load_detail_orders(spark, raw_orders, ns)
    load_detail_items(spark, raw_items, ns)
    return refresh_sales_stats(spark, ns)


def run_product_mart(spark: SparkSession, raw_products: DataFrame, raw_orders: DataFrame,
                     raw_items: DataFrame, ns: str) -> DataFrame:
    """Whole shop job: detail products, then orders, then items (parents
    first), then the popularity mart upsert. Returns the mart."""
    run_id = uuid.uuid4().hex
    load_detail_products(spark, raw_products, ns, run_id)
    load_detail_orders(spark, raw_orders, ns, run_id)
    load_detail_items(spark, raw_items, ns, run_id)
    return refresh_popularity_mart(spark, ns)


def assign_product_keys(spark: SparkSession, raw_products: DataFrame, path: str) -> DataFrame:
    """Dense product keys for names: stored names keep their key, new names
    continue from the largest stored key in code-point order."""
    stored = read_if_stored(spark, path)
    fresh = tbl.assign_keys(raw_products.select("product_name"), stored, "product_name",
                            "product_key")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# queries over a folder of raw tables
# --------------------------------------------------------------------------

def _raw(spark, data_dir):
    # items get per-row id validation; spread them when the scan is coarse
    return (read_table(spark, data_dir, "shop_products"), read_table(spark, data_dir, "shop_orders"),
            spread(read_table(spark, data_dir, "shop_order_items")))


def _pure_detail(spark, data_dir):
    products, orders, items = _raw(spark, data_dir)
    dp, do = ops.detail_products(products), ops.detail_orders(orders)
    return dp, do, ops.detail_items(items, do, dp)


def products_detail_load(spark: SparkSession, data_dir: str, ns: str | None = None) -> DataFrame:
    """Detail products after loading the raw product table."""
    ns = ns or scratch_path(spark, "shop_ns")
    return load_detail_products(spark, _raw(spark, data_dir)[0], ns)


_DETAIL_CTES = f"""
dp AS (SELECT lower(trim(product_id)) AS product_id, min(product_name) AS product_name
       FROM shop_products
       WHERE regexp_matches(lower(trim(product_id)), {_RX}) AND product_name IS NOT NULL
       GROUP BY 1),
dord AS (SELECT lower(trim(order_id)) AS order_id, min(order_date) AS order_date FROM shop_orders
         WHERE regexp_matches(lower(trim(order_id)), {_RX}) AND order_date IS NOT NULL GROUP BY 1),
ri AS (SELECT DISTINCT * FROM shop_order_items),
ti AS (SELECT ri.*, lower(trim(item_id)) AS iid, lower(trim(order_id)) AS oid,
         lower(trim(product_id)) AS pid,
         coalesce(regexp_matches(lower(trim(item_id)), {_RX}), false) AS ok_i,
         coalesce(regexp_matches(lower(trim(order_id)), {_RX}), false) AS ok_o,
         coalesce(regexp_matches(lower(trim(product_id)), {_RX}), false) AS ok_p
       FROM ri),
tagged AS (
  SELECT ti.*, list_sort(list_filter([
    CASE WHEN NOT ok_i THEN 'bad_item_id' END,
    CASE WHEN NOT ok_o THEN 'bad_order_id' END,
    CASE WHEN NOT ok_p THEN 'bad_product_id' END,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
    CASE WHEN price IS NULL THEN 'missing_price' END,
    CASE WHEN total_price IS NULL THEN 'missing_total_price' END,
    CASE WHEN ok_o AND oid NOT IN (SELECT order_id FROM dord) THEN 'unknown_order' END,
    CASE WHEN ok_p AND pid NOT IN (SELECT product_id FROM dp) THEN 'unknown_product' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM ti),
di AS (
  SELECT iid AS item_id, oid AS order_id, pid AS product_id, quantity,
    CAST(round(price, 2) AS DECIMAL(10,2)) AS price,
    CAST(round(total_price, 2) AS DECIMAL(10,2)) AS total_price
  FROM (SELECT *, row_number() OVER (PARTITION BY iid ORDER BY oid, pid, quantity, price, total_price) AS rn
        FROM tagged WHERE len(reasons) = 0)
  WHERE rn = 1)
"""

PRODUCTS_DETAIL_LOAD_SQL = f"WITH {_DETAIL_CTES} SELECT product_id, product_name FROM dp"


def shop_orders_detail_load(spark: SparkSession, data_dir: str, ns: str | None = None) -> DataFrame:
    """Detail orders after loading the raw order table."""
    ns = ns or scratch_path(spark, "shop_ns")
    return load_detail_orders(spark, _raw(spark, data_dir)[1], ns)


SHOP_ORDERS_DETAIL_LOAD_SQL = f"WITH {_DETAIL_CTES} SELECT order_id, order_date FROM dord"


def order_items_detail_load(spark: SparkSession, data_dir: str, ns: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Detail items after loading products, orders, then items."""
    ns = ns or scratch_path(spark, "shop_ns")
    products, orders, items = _raw(spark, data_dir)
    run_id = run_id or uuid.uuid4().hex
    load_detail_products(spark, products, ns, run_id)
    load_detail_orders(spark, orders, ns, run_id)
    return load_detail_items(spark, items, ns, run_id)


ORDER_ITEMS_DETAIL_LOAD_SQL = f"""WITH {_DETAIL_CTES}
SELECT item_id, order_id, product_id, quantity, price, total_price FROM di
"""


def order_item_rejects(spark: SparkSession, data_dir: str, ns: str | None = None) -> DataFrame:
    """Raw items that this run's detail load quarantined."""
    ns, run_id = ns or scratch_path(spark, "shop_ns"), uuid.uuid4().hex
    order_items_detail_load(spark, data_dir, ns, run_id)
    return spark.read.parquet(f"{ns}/dds/rejects/order_items/run_id={run_id}").select(
        "item_id", "order_id", "product_id", "quantity", "price", "total_price", "reasons")


ORDER_ITEM_REJECTS_SQL = f"""WITH {_DETAIL_CTES}
SELECT item_id, order_id, product_id, quantity, price, total_price, reasons
FROM tagged WHERE len(reasons) > 0
"""


def order_item_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key, not-null and foreign-key audit of the raw items."""
    products, orders, items = _raw(spark, data_dir)
    return ops.item_constraint_audit(items, orders, products)


ORDER_ITEM_CONSTRAINT_AUDIT_SQL = """
WITH raw AS (SELECT *, lower(trim(item_id)) AS iid, lower(trim(order_id)) AS oid,
               lower(trim(product_id)) AS pid FROM shop_order_items),
ok AS (SELECT DISTINCT lower(trim(order_id)) AS k FROM shop_orders WHERE order_id IS NOT NULL),
pk AS (SELECT DISTINCT lower(trim(product_id)) AS k FROM shop_products WHERE product_id IS NOT NULL),
dup AS (SELECT lower(trim(item_id)) AS iid
        FROM (SELECT DISTINCT * FROM shop_order_items) d WHERE item_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1),
v AS (
  SELECT 'primary_key' AS rule, item_id FROM raw WHERE iid IN (SELECT iid FROM dup)
  UNION ALL
  SELECT 'not_null', item_id FROM raw
  WHERE coalesce(iid, '') = '' OR coalesce(oid, '') = '' OR coalesce(pid, '') = ''
  UNION ALL
  SELECT 'foreign_key_order', item_id FROM raw
  WHERE coalesce(oid, '') <> '' AND oid NOT IN (SELECT k FROM ok)
  UNION ALL
  SELECT 'foreign_key_product', item_id FROM raw
  WHERE coalesce(pid, '') <> '' AND pid NOT IN (SELECT k FROM pk))
SELECT rule, item_id, count(*) AS violations FROM v GROUP BY rule, item_id
"""


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and distinct orders per detail product."""
    dp, _, di = _pure_detail(spark, data_dir)
    return ops.product_popularity(di, dp)


PRODUCT_POPULARITY_SQL = f"""WITH {_DETAIL_CTES}
SELECT di.product_id, dp.product_name, CAST(sum(di.quantity) AS BIGINT) AS total_quantity_sold,
  CAST(sum(di.total_price) AS DECIMAL(18,2)) AS total_revenue,
  count(DISTINCT di.order_id) AS order_count
FROM di JOIN dp ON dp.product_id = di.product_id
GROUP BY di.product_id, dp.product_name
"""


def product_surrogate_keys(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Dense ids for product names, continuing from stored ids."""
    path = path or scratch_path(spark, "product_keys")
    return assign_product_keys(spark, _raw(spark, data_dir)[0], path)


PRODUCT_SURROGATE_KEYS_SQL = """
SELECT product_name, row_number() OVER (ORDER BY product_name) AS product_key
FROM (SELECT DISTINCT product_name FROM shop_products WHERE product_name IS NOT NULL)
"""


def popular_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity per normalized product name over all its ids."""
    dp, _, di = _pure_detail(spark, data_dir)
    return ops.popularity_by_name(di, dp)


POPULAR_PRODUCTS_BY_NAME_SQL = f"""WITH {_DETAIL_CTES}
SELECT lower(regexp_replace(trim(dp.product_name), ' +', ' ', 'g')) AS name_key,
  count(DISTINCT di.product_id) AS product_ids,
  CAST(sum(di.quantity) AS BIGINT) AS total_quantity_sold,
  CAST(sum(di.total_price) AS DECIMAL(18,2)) AS total_revenue,
  count(DISTINCT di.order_id) AS order_count
FROM di JOIN dp ON dp.product_id = di.product_id
GROUP BY 1
"""


def product_mart_refresh(spark: SparkSession, data_dir: str, ns: str | None = None) -> DataFrame:
    """Whole shop job into namespace ``ns``; returns the popularity mart."""
    ns = ns or scratch_path(spark, "shop_ns")
    return run_product_mart(spark, *_raw(spark, data_dir), ns)


PRODUCT_MART_REFRESH_SQL = PRODUCT_POPULARITY_SQL


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same orders, with their lift."""
    dp, _, di = _pure_detail(spark, data_dir)
    return ops.bought_together(di, dp)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_DETAIL_CTES},
b AS (SELECT DISTINCT di.order_id, lower(regexp_replace(trim(dp.product_name), ' +', ' ', 'g')) AS name
      FROM di JOIN dp ON dp.product_id = di.product_id),
n AS (SELECT name, count(*) AS orders FROM b GROUP BY 1)
SELECT x.name AS product_a, y.name AS product_b, count(*) AS orders_together,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(nx.orders)::DOUBLE * any_value(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.name < y.name
JOIN n nx ON nx.name = x.name JOIN n ny ON ny.name = y.name
GROUP BY 1, 2
"""


def sales_stats_mart(spark: SparkSession, data_dir: str, ns: str | None = None) -> DataFrame:
    """Total sales and best product per day, after the whole load."""
    return run_sales_stats(spark, *_raw(spark, data_dir), ns or scratch_path(spark, "shop_ns")).select(
        "period", "total_sales", "top_product_id")


SALES_STATS_MART_SQL = f"""WITH {_DETAIL_CTES},
d AS (SELECT CAST(dord.order_date AS DATE) AS period, di.product_id, sum(di.total_price) AS sales
      FROM di JOIN dord ON dord.order_id = di.order_id GROUP BY 1, 2)
SELECT period, CAST(sum(sales) AS DECIMAL(18,2)) AS total_sales,
  first(product_id ORDER BY sales DESC, product_id) AS top_product_id
FROM d GROUP BY 1
"""
