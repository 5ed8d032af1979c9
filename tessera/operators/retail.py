"""Retail aggregates: sales per category, spend per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: total quantity and total of line amounts. Items are
    summed per product first, then joined to products (items of unknown
    products drop out). ``order_items``: product_id, quantity, line_total
    (decimal); ``products``: product_id, category."""
    per_product = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("q"), F.sum("line_total").alias("s"))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(F.sum("q").alias("total_quantity"),
                                     F.sum("s").cast("decimal(20,2)").alias("total_sales")))


def user_spend(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Order total per (name, card) matched on card number; NULL prices
    skipped. Orders are summed per card before the join."""
    per_card = orders.groupBy("card_number").agg(F.sum("total_price").alias("total_price"))
    return (users.select("name", "card_number").join(per_card, "card_number")
            .groupBy("name", "card_number")
            .agg(F.sum("total_price").cast("decimal(20,2)").alias("total_price")))
