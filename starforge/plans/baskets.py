"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.tables import written


def products_bought_together(log: DataFrame) -> DataFrame:
    """(product_a, category_a, product_b, category_b, orders, orders_a, orders_b, lift) per pair that an order holds.

    A product is a (product_name, category) pair, NULL equal to NULL, and counts once per
    order. Orders without an id are left out. A lift above 1 means that the two are ordered
    together more often than chance. An order pairs distinct products only, so its pairs are
    bounded by the catalogue, however many lines it has.
    """
    product = F.struct("product_name", "category").alias("product")
    held = written(log.where("order_id is not null").select("order_id", product).distinct(), "order-products")
    orders = held.select("order_id").distinct().count()
    uses = written(held.groupBy("product").agg(F.count("*").alias("uses")), "product-orders")

    a, b = held.select("order_id", F.col("product").alias("a")), held.select("order_id", F.col("product").alias("b"))
    pairs = a.join(b, "order_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count("*").alias("orders"))
    counted = pairs.join(uses.toDF("a", "orders_a"), "a").join(uses.toDF("b", "orders_b"), "b")
    return counted.select(
        F.col("a.product_name").alias("product_a"),
        F.col("a.category").alias("category_a"),
        F.col("b.product_name").alias("product_b"),
        F.col("b.category").alias("category_b"),
        "orders",
        "orders_a",
        "orders_b",
        (F.col("orders").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
