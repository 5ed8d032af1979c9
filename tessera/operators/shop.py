"""Shop detail layer and product marts.

Raw landed products, orders and order items are normalized (ids trimmed and
lower-cased), validated, de-duplicated to one row per id and checked
against their parents; rejected rows are kept with the rules they break.
Marts aggregate the detail items per product or product name.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quality import failed_rules
from tessera.session import scratch_path

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def norm_id(col) -> Column:
    """Normal form of an id: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def valid_id(col) -> Column:
    """True when the normalized id is 8-4-4-4-12 hexadecimal digits (NULL
    counts as invalid)."""
    return F.coalesce(norm_id(col).rlike(UUID_PATTERN), F.lit(False))


def detail_products(raw_products: DataFrame) -> DataFrame:
    """One row per normalized valid product id with a name; among several
    names the first in code-point order; name kept as landed."""
    return (raw_products.where(valid_id("product_id") & F.col("product_name").isNotNull())
            .groupBy(norm_id("product_id").alias("product_id"))
            .agg(F.min("product_name").alias("product_name")))


def product_rejects(raw_products: DataFrame) -> DataFrame:
    """Distinct raw product rows that cannot enter the detail layer."""
    return (raw_products
            .withColumn("reasons", failed_rules({
                "bad_product_id": ~valid_id("product_id"),
                "missing_product_name": F.col("product_name").isNull()}))
            .where(F.size("reasons") > 0).distinct())


def detail_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per normalized valid order id with a date; the earliest date
    when an id has several."""
    return (raw_orders.where(valid_id("order_id") & F.col("order_date").isNotNull())
            .groupBy(norm_id("order_id").alias("order_id"))
            .agg(F.min("order_date").alias("order_date")))


def order_rejects(raw_orders: DataFrame) -> DataFrame:
    """Distinct raw order rows that cannot enter the detail layer."""
    return (raw_orders
            .withColumn("reasons", failed_rules({
                "bad_order_id": ~valid_id("order_id"),
                "missing_order_date": F.col("order_date").isNull()}))
            .where(F.size("reasons") > 0).distinct())


def _item_rules(raw_items: DataFrame, orders: DataFrame, products: DataFrame,
                distinct: bool = True) -> tuple[DataFrame, dict]:
    """Raw item rows (exact repeats once when ``distinct``) with parent flags,
    and the rules as broken-conditions. Parent checks are left joins on the
    key-unique detail parents."""
    items = raw_items.distinct() if distinct else raw_items
    known_orders = orders.select(F.col("order_id").alias("_known_order"), F.lit(True).alias("_has_order"))
    known_products = products.select(F.col("product_id").alias("_known_product"),
                                     F.lit(True).alias("_has_product"))
    # Both parents hold one row per key. Adaptive execution measures them at
    # run time and broadcasts whichever turns out small; otherwise the joins
    # stay shuffled, with skewed partitions (a hot product) split.
    items = (items.join(known_orders, norm_id("order_id") == F.col("_known_order"), "left")
             .join(known_products, norm_id("product_id") == F.col("_known_product"), "left")
             .drop("_known_order", "_known_product"))
    ok_order, ok_product = valid_id("order_id"), valid_id("product_id")
    rules = {
        "bad_item_id": ~valid_id("item_id"),
        "bad_order_id": ~ok_order,
        "bad_product_id": ~ok_product,
        "missing_quantity": F.col("quantity").isNull(),
        "missing_price": F.col("price").isNull(),
        "missing_total_price": F.col("total_price").isNull(),
        "unknown_order": ok_order & F.col("_has_order").isNull(),
        "unknown_product": ok_product & F.col("_has_product").isNull(),
    }
    return items, rules


def _broken(rules: dict) -> Column:
    """Whether a row breaks any of the rules."""
    return reduce(or_, (F.coalesce(cond, F.lit(False)) for cond in rules.values()))


def _tag_items(raw_items: DataFrame, orders: DataFrame, products: DataFrame,
               distinct: bool = True) -> DataFrame:
    """Raw item rows with the sorted names of the rules they break."""
    items, rules = _item_rules(raw_items, orders, products, distinct)
    # most rows break none, and finding the names costs far more than that
    reasons = F.when(_broken(rules), failed_rules(rules)).otherwise(F.array().cast("array<string>"))
    return items.withColumn("reasons", reasons).drop("_has_order", "_has_product")


def _valid_items(raw_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw item rows breaking no rule: one boolean per row, no rule names."""
    items, rules = _item_rules(raw_items, orders, products, distinct=False)
    return items.where(~_broken(rules)).withColumn("reasons", F.array().cast("array<string>"))


def tag_items(raw_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw item rows, repeats included, with the sorted names of the rules
    they break (empty for valid rows)."""
    return _tag_items(raw_items, orders, products, distinct=False)


def detail_items(raw_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per normalized valid item id whose order and product are in
    the detail layer; among differing valid rows the smallest by (order,
    product, quantity, price, total price); money rounded to cents."""
    # exact repeats need no separate de-duplication: the per-id minimum
    # absorbs them
    return detail_of(_valid_items(raw_items, orders, products))


def detail_of(tagged: DataFrame) -> DataFrame:
    """Detail items from tagged raw rows (see ``detail_items``)."""
    valid = tagged.where(F.size("reasons") == 0)
    best = valid.groupBy(norm_id("item_id").alias("item_id")).agg(F.min(F.struct(
        norm_id("order_id").alias("order_id"), norm_id("product_id").alias("product_id"),
        "quantity", "price", "total_price")).alias("r"))
    return best.select(
        "item_id", "r.order_id", "r.product_id", "r.quantity",
        F.round("r.price", 2).cast("decimal(10,2)").alias("price"),
        F.round("r.total_price", 2).cast("decimal(10,2)").alias("total_price"))


def item_rejects(raw_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct raw item rows breaking at least one rule, as landed, with the
    sorted rule names."""
    return rejects_of(tag_items(raw_items, orders, products))


def rejects_of(tagged: DataFrame) -> DataFrame:
    """Distinct rejected rows from tagged raw rows (see ``item_rejects``)."""
    return (tagged.where(F.size("reasons") > 0)
            .select("item_id", "order_id", "product_id", "quantity", "price", "total_price",
                    "reasons").distinct())


def item_constraint_audit(raw_items: DataFrame, raw_orders: DataFrame,
                          raw_products: DataFrame) -> DataFrame:
    """Raw items against the detail schema's constraints, ids normalized:
    ``primary_key`` (one id on differing rows), ``not_null`` (null or empty
    id), ``foreign_key_order`` / ``foreign_key_product`` (reference missing
    from the raw parents; empty references pass). One row per (rule, item_id
    as landed) with the number of raw rows breaking it."""
    items = raw_items.select("*", norm_id("item_id").alias("_iid"),
                             norm_id("order_id").alias("_oid"),
                             norm_id("product_id").alias("_pid"))
    differing = (raw_items.distinct().where(F.col("item_id").isNotNull())
                 .groupBy(norm_id("item_id").alias("_iid"))
                 .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_iid"))
    order_keys = raw_orders.select(norm_id("order_id").alias("_oid")).distinct()
    product_keys = raw_products.select(norm_id("product_id").alias("_pid")).distinct()

    def empty(c):
        return F.coalesce(F.col(c), F.lit("")) == ""

    # one pass over the items: flag each row by left joins against the
    # duplicated ids and the parent key sets, then count per broken rule
    flagged = (items.join(differing.withColumn("_dup", F.lit(True)), "_iid", "left")
               .join(order_keys.withColumn("_has_order", F.lit(True)), "_oid", "left")
               .join(product_keys.withColumn("_has_product", F.lit(True)), "_pid", "left"))
    broken = F.array_compact(F.array(
        F.when(F.col("_dup"), F.lit("primary_key")),
        F.when(empty("_iid") | empty("_oid") | empty("_pid"), F.lit("not_null")),
        F.when(~empty("_oid") & F.col("_has_order").isNull(), F.lit("foreign_key_order")),
        F.when(~empty("_pid") & F.col("_has_product").isNull(), F.lit("foreign_key_product"))))
    return (flagged.select(F.explode(broken).alias("rule"), "item_id")
            .groupBy("rule", "item_id").agg(F.count(F.lit(1)).alias("violations")))


def product_popularity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per detail product with items: quantity sold, revenue and distinct
    orders. Items are aggregated per product before the product join; the
    distinct-order count is planned as a two-level aggregate keyed by
    (product, order), so one very hot product is spread over many tasks."""
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum("total_price").cast("decimal(18,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"))
    return (per_product.join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "total_quantity_sold", "total_revenue",
                    "order_count"))


def name_key(col) -> Column:
    """Product name compared without case and surrounding or doubled blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def popularity_by_name(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per normalized product name: product ids with items, quantity,
    revenue and distinct orders over all ids carrying that name."""
    named = items.join(products.select("product_id", name_key("product_name").alias("name_key")),
                       "product_id")
    return named.groupBy("name_key").agg(
        F.count_distinct("product_id").alias("product_ids"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum("total_price").cast("decimal(18,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"))


def bought_together(items: DataFrame, products: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of product names that occur in the same orders.

    ``product_a`` and ``product_b`` (normalized names, the smaller first),
    ``orders_together`` and ``lift``: how many times more often they share an
    order than if products were bought independently.

    The names of an order are dealt into blocks of about ``block``, and each
    pair of blocks meets under a key of its own. Ordinary orders have one
    block; one with very many products is paired up by many tasks.
    """
    names = products.select("product_id", name_key("product_name").alias("name"))
    path = scratch_path(items.sparkSession, "baskets")
    items.join(names, "product_id").select("order_id", "name").distinct().write.parquet(path)
    baskets = items.sparkSession.read.parquet(path)
    large = baskets.groupBy("order_id").count().where(F.col("count") > block).select(
        "order_id", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, others = F.pmod(F.hash("name"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("order_id", F.col("name").alias("product_a"), own.alias("block_a"), others.alias("block_b"))
    right = dealt.select("order_id", F.col("name").alias("product_b"), own.alias("block_b"), others.alias("block_a"))
    pairs = left.join(right, ["order_id", "block_a", "block_b"]).where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.groupBy("name").agg(F.count("*").alias("orders"))
    total = baskets.select("order_id").distinct().count()
    return (pairs.join(orders.select(F.col("name").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col("name").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day with items: ``period``, ``total_sales`` and ``top_product_id``,
    the product with the largest sales, ties to the smallest id. Items are
    summed per order and product before they meet the orders."""
    sold = items.groupBy("order_id", "product_id").agg(F.sum("total_price").alias("sales"))
    per_product = sold.join(orders.select("order_id", F.to_date("order_date").alias("period")), "order_id").groupBy(
        "period", "product_id").agg(F.sum("sales").alias("sales"))
    return per_product.groupBy("period").agg(
        F.sum("sales").cast("decimal(18,2)").alias("total_sales"),
        F.min_by("product_id", F.struct(-F.col("sales"), "product_id")).alias("top_product_id"))
