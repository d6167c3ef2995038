"""Order star jobs over a folder of input tables (order_log, stored dimensions, order_fact)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.model import DIM_CUSTOMER, DIM_PRODUCT
from starforge.plans import baskets, order_lines, order_star
from starforge.plans.warehouse import Warehouse
from starforge.sources.logs import read_order_log_files
from starforge.sources.tables import written
from starforge.jobs.common import new_warehouse, order_log, stored_order_dimensions, table

CONTENT = ("order_date", "customer_name", "region", "product_name", "category", "amount")


def _seeded(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    wh = new_warehouse(spark, label)
    order_star.seed(spark, wh, stored_order_dimensions(spark, tables_dir), table(spark, tables_dir, "order_fact"))
    return wh


def dim_customer_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension grown with the log's unseen (customer_name, region) pairs."""
    wh = _seeded(spark, tables_dir, "dim_customer")
    return order_star.grow_order_dimension(spark, order_log(spark, tables_dir), wh, DIM_CUSTOMER)


def dim_product_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension grown with the log's unseen (product_name, category) pairs."""
    wh = _seeded(spark, tables_dir, "dim_product")
    return order_star.grow_order_dimension(spark, order_log(spark, tables_dir), wh, DIM_PRODUCT)


def fact_order_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative order fact after loading the order log: stored rows first."""
    wh = _seeded(spark, tables_dir, "fact_order")
    return order_star.load_orders(spark, order_log(spark, tables_dir), wh).drop("receive_date")


def fact_order_update_from_files(
    spark: SparkSession, tables_dir: str, folder: str, days: Iterable[str] | None = None
) -> DataFrame:
    """The cumulative order fact after loading the daily CSV order logs of a folder, by receive day."""
    wh = _seeded(spark, tables_dir, "fact_order")
    # The log is read several times, so it is parsed once.
    log = written(read_order_log_files(spark, folder, days), "order-log")
    return order_star.load_orders(spark, log, wh).drop("receive_date")


def order_star_backfill(spark: SparkSession, tables_dir: str, log_folder: str | None = None) -> DataFrame:
    """The order fact after all receive days, with the day whose load added each row.

    The log is read from the daily CSV files of `log_folder`, or from the table without one.
    The days are loaded twice; the second load finds every order stored and adds nothing.
    """
    wh = _seeded(spark, tables_dir, "order_backfill")
    log = written(read_order_log_files(spark, log_folder), "order-log") if log_folder else order_log(spark, tables_dir)
    order_star.load_orders(spark, log, wh)
    return order_star.load_orders(spark, log, wh)


def fact_order_line_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product of each order, with its latest correction; loading the log again changes nothing."""
    wh = _seeded(spark, tables_dir, "order_lines")
    return order_lines.load_order_lines(spark, order_log(spark, tables_dir), wh)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, and how much more often than chance."""
    return baskets.products_bought_together(order_log(spark, tables_dir))


def order_star_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the order star from the order log alone."""
    wh = new_warehouse(spark, "order_star")
    return order_star.load_orders(spark, order_log(spark, tables_dir), wh, fresh=True).drop("receive_date")


def order_star_validated_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order log, then publish each order star table that passes its checks."""
    wh = _seeded(spark, tables_dir, "order_publish")
    order_star.load_orders(spark, order_log(spark, tables_dir), wh)
    return order_star.publish(spark, wh, Warehouse(wh.path("published")))


def fact_order_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, amount and refunds per order_date of the order fact after this load."""
    fact = fact_order_update(spark, tables_dir)
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount") < 0).cast("bigint").alias("refunds"),
    )


def order_correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose later lines the first-row-wins rule drops, and the amount kept."""
    log = order_log(spark, tables_dir).where(F.col("order_id").isNotNull())
    stored = table(spark, tables_dir, "order_fact").where(F.col("order_id").isNotNull())
    per_order = log.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*CONTENT)).alias("distinct_lines"),
        F.min(F.struct("log_file", "line_no", "amount")).alias("_first"),
    )
    stored_amount = stored.select("order_id", F.col("amount").alias("_stored_amount"), F.lit(True).alias("_held"))
    joined = per_order.join(stored_amount, "order_id", "left")
    held = F.col("_held").isNotNull()
    return joined.where((F.col("distinct_lines") > 1) | held).select(
        "order_id",
        F.col("lines").cast("bigint"),
        F.col("distinct_lines").cast("bigint"),
        held.alias("in_stored_fact"),
        F.when(held, F.col("_stored_amount")).otherwise(F.col("_first.amount")).alias("kept_amount"),
    )


def customer_region_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names seen in two or more regions across the dimension and the log."""
    log = order_log(spark, tables_dir).select("customer_name", "region", F.lit(1).alias("_from_log"))
    dim = table(spark, tables_dir, "customer_dim").select("customer_name", "region", F.lit(0).alias("_from_log"))
    per_name = (
        log.unionByName(dim)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.count_distinct("region").alias("regions"),
            F.max(F.col("region").isNull()).alias("null_region"),
            F.sum("_from_log").alias("lines"),
        )
    )
    return per_name.where(F.col("regions") >= 2).select(
        "customer_name", F.col("regions").cast("bigint"), "null_region", F.col("lines").cast("bigint")
    )


def sales_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount of the stored order fact by customer region and product category."""
    fact = table(spark, tables_dir, "order_fact")
    customers = table(spark, tables_dir, "customer_dim").select("customer_id", "region")
    products = table(spark, tables_dir, "product_dim").select("product_id", "category")
    rows = fact.join(customers, "customer_id", "left").join(products, "product_id", "left")
    return rows.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.avg("amount").alias("avg_amount"),
    )


def top_customers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest total amount in the stored order fact."""
    fact = table(spark, tables_dir, "order_fact").where(F.col("customer_id").isNotNull())
    totals = fact.groupBy("customer_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("orders")
    )
    # Per-partition top ten, merged: no global sort of all customers.
    top = totals.orderBy(F.col("total_amount").desc_nulls_last(), "customer_id").limit(10)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_amount").desc_nulls_last(), "customer_id")),
    )
    names = table(spark, tables_dir, "customer_dim").select("customer_id", "customer_name", "region")
    return ranked.join(names, "customer_id", "left").select(
        "rank", "customer_id", "customer_name", "region", "total_amount", F.col("orders").cast("bigint")
    )
