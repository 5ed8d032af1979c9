"""Warehouse jobs: workbooks -> raw -> spend mart; raw users and orders ->
customer detail layer; full-table extracts into the catalog.

Each job writes under a namespace folder ``ns`` (``ns/raw/...``,
``ns/dds/...``, ``ns/data_mart/...``) so pipelines whose raw tables share a
name (users, orders) never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import quality
from tessera.operators import tables as tbl
from tessera.operators.relational import distinct_rows
from tessera.sources.excel import read_excel
from tessera.sources.keyranges import key_ranges
from tessera.sources.tables import read_catalog_or_jdbc, read_if_stored, read_table

S, I, L = T.StringType(), T.IntegerType(), T.LongType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Workbook layouts, by column position.
WORKBOOK_USERS = _schema(("name", S), ("surname", S), ("city", S), ("age", I),
                         ("card_number", S))
WORKBOOK_ORDERS = _schema(("id", L), ("name", S), ("quantity", I), ("price", T.DecimalType(10, 2)),
                          ("total_price", T.DecimalType(12, 2)), ("card_number", S))
WORKBOOK_DELIVERIES = _schema(
    ("delivery_number", S), ("order_id", L), ("goods_array", S), ("delivery_company", S),
    ("delivery_price", T.DecimalType(10, 2)), ("courier_name", S), ("courier_phone", S),
    ("start_date", T.TimestampNTZType()), ("end_date", T.TimestampNTZType()), ("city", S),
    ("warehouse", S), ("warehouse_address", S))


def one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """The smallest row of each key, by its remaining columns."""
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key).agg(F.min(F.struct(*others)).alias("_r"))
            .select(*key, *[F.col(f"_r.{c}").alias(c) for c in others]))


def user_spend_by_card(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Order total per user name, surname and card, matched on card number.
    Orders are summed per card before the join."""
    per_card = orders.groupBy("card_number").agg(F.sum("total_price").alias("total_price"))
    return (users.select("name", "surname", "card_number").join(per_card, "card_number")
            .groupBy("name", "surname", "card_number")
            .agg(F.sum("total_price").cast("decimal(18,2)").alias("total_price"))
            .select("name", "surname", "total_price", "card_number"))


def refresh_spend_mart(spark: SparkSession, ns: str) -> DataFrame:
    """Replace the spend mart from the raw users and orders under ``ns``. Rows
    may have been loaded again: each user row and each order counts once.
    Orders without an id are told apart by source file and row number."""
    users = distinct_rows(spark.read.parquet(f"{ns}/raw/users"), ["name", "surname", "card_number"])
    raw = spark.read.parquet(f"{ns}/raw/orders")
    orders = one_per_key(raw.where("id IS NOT NULL"), ["id"]).unionByName(
        one_per_key(raw.where("id IS NULL"), ["source_file", "row_no"]))
    mart = tbl.VersionedTable(spark, f"{ns}/data_mart/spend_per_user")
    return mart.replace(user_spend_by_card(users, orders))


def run_spend_mart(spark: SparkSession, workbooks: dict[str, str], ns: str) -> DataFrame:
    """Users, orders and deliveries workbooks (paths or globs keyed by
    ``users``/``orders``/``deliveries``) appended to raw tables, then the
    spend mart replaced. A workbook may be loaded again."""
    layouts = {"users": WORKBOOK_USERS, "orders": WORKBOOK_ORDERS,
               "deliveries": WORKBOOK_DELIVERIES}
    for name, layout in layouts.items():
        if name in workbooks:
            read_excel(spark, workbooks[name], layout).write.mode("append").parquet(
                f"{ns}/raw/{name}")
    return refresh_spend_mart(spark, ns)


# Raw landed layouts of the customer pipeline.
RAW_USERS = _schema(("user_id", S), ("name", S), ("surname", S), ("age", S), ("email", S),
                    ("phone", S), ("card_number", S))
RAW_ORDERS = _schema(("order_id", S), ("product", S), ("quantity", S), ("price_per_unit", S),
                     ("total_price", S), ("card_number", S), ("user_id", S))


def validate_users(raw_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detail-user contract: every field present, ``user_id`` at most 20
    characters, age an integer. Returns (valid typed rows, rejects)."""
    age = quality.coerce_int("age", "int")
    rules = {f"missing_{c}": F.col(c).isNull() for c in RAW_USERS.fieldNames()}
    rules["user_id_too_long"] = F.length("user_id") > 20
    rules["bad_age"] = F.col("age").isNotNull() & age.isNull()
    valid, rejected = quality.validate(raw_users, rules, stored=True)
    return valid.withColumn("age", age), rejected


def validate_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detail-order contract: numeric order id (``"3"`` or ``"3.0"``, not
    1.5), integer quantity and prices, every field present."""
    ints = {"order_id": "long", "quantity": "int", "price_per_unit": "int", "total_price": "int"}
    rules = {f"missing_{c}": F.col(c).isNull() for c in RAW_ORDERS.fieldNames()}
    for c, kind in ints.items():
        rules[f"bad_{c}"] = F.col(c).isNotNull() & quality.coerce_int(c, kind).isNull()
    valid, rejected = quality.validate(raw_orders, rules, stored=True)
    return valid.withColumns({c: quality.coerce_int(c, kind) for c, kind in ints.items()}), rejected


def _append_new(spark, incoming: DataFrame, path: str, key: list[str]) -> DataFrame:
    stored = read_if_stored(spark, path)
    fresh = incoming if stored is None else tbl.new_rows(incoming, stored, key)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def run_customer_dds(spark: SparkSession, raw_users: DataFrame, raw_orders: DataFrame,
                     ns: str) -> dict[str, DataFrame]:
    """Raw users and orders -> detail users, cards, products and orders.

    Only keys not yet stored are added; each key keeps one row (the
    smallest by its remaining columns). Products get dense ids continuing
    from the largest stored id, and orders reference those stored ids.
    Rejected rows are quarantined with their reasons.
    """
    run_id = uuid.uuid4().hex
    users, bad_users = validate_users(raw_users)
    orders, bad_orders = validate_orders(raw_orders)
    bad_users.write.mode("append").parquet(f"{ns}/dds/rejects/users/run_id={run_id}")
    bad_orders.write.mode("append").parquet(f"{ns}/dds/rejects/orders/run_id={run_id}")

    out = {}
    out["users"] = _append_new(spark, one_per_key(
        users.select("user_id", "name", "surname", "age", "email", "phone"), ["user_id"]),
        f"{ns}/dds/users", ["user_id"])
    out["cards"] = _append_new(spark, one_per_key(
        users.select("card_number", "user_id"), ["card_number"]), f"{ns}/dds/cards",
        ["card_number"])
    products_path = f"{ns}/dds/products"
    stored = read_if_stored(spark, products_path)
    fresh = tbl.assign_keys(orders.select(F.col("product").alias("product_name")),
                            stored, "product_name", "product_id")
    fresh.select("product_id", "product_name").write.mode("append").parquet(products_path)
    out["products"] = spark.read.parquet(products_path)
    keyed = tbl.lookup_key(orders, out["products"], "product", "product_name", "product_id")
    out["orders"] = _append_new(spark, one_per_key(
        keyed.select("order_id", "quantity", "price_per_unit", "total_price", "card_number",
                     "user_id", "product_id"), ["order_id"]), f"{ns}/dds/orders", ["order_id"])
    return out


def extract_to_catalog(spark: SparkSession, tables: dict[str, str | None], database: str,
                       url: str | None = None, num_partitions: int = 64,
                       read=None) -> DataFrame:
    """Full scans of source tables into catalog tables ``database.<name>``.

    ``tables`` maps a table name to its key column (or None for one scan).
    With a JDBC ``url`` each scan is split into ``num_partitions`` key ranges
    read in parallel; ``read(name)`` may supply the source DataFrame instead (a
    folder of Parquet files, another catalog). Returns rows per table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, key in tables.items():
        df = read(name) if read is not None else read_catalog_or_jdbc(
            spark, name, url=url, partition_col=key, num_partitions=num_partitions)
        # an explicit location under the database folder: a rerun in a new
        # session replaces the copy even when the catalog forgot the table
        location = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.{name}")
        counts.append(spark.table(f"{database}.{name}").groupBy()
                      .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"),
                                                                    "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Airline tables and the key each full scan is split on (None: one scan).
AIRLINE_TABLES = {"airports": None, "aircrafts": None, "seats": None, "flights": "flight_id",
                  "bookings": "book_ref", "tickets": "ticket_no", "ticket_flights": "flight_id",
                  "boarding_passes": "flight_id"}


def airline_db_extract(spark: SparkSession, data_dir: str | None = None,
                       database: str = "airline_raw", url: str | None = None,
                       num_partitions: int = 64) -> DataFrame:
    """Copy the airline tables into catalog database ``database``: over JDBC
    from ``url`` (key-range partitioned scans), or from a folder of Parquet
    tables ``data_dir``. Returns rows per copied table."""
    read = None if url else (lambda name: read_table(spark, data_dir, name))
    return extract_to_catalog(spark, AIRLINE_TABLES, database, url=url,
                              num_partitions=num_partitions, read=read)


def text_key_ranges(spark: SparkSession, data_dir: str, parts: int = 16) -> DataFrame:
    """Ranges of similar size over the text keys of tickets and bookings, by
    which their full scans can be read in parallel."""
    found = [key_ranges(read_table(spark, data_dir, name), AIRLINE_TABLES[name], parts).select(
        F.lit(name).alias("table_name"), "*") for name in ("tickets", "bookings")]
    return found[0].unionByName(found[1])
