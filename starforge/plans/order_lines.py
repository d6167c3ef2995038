"""The order line fact: every product of an order, with its latest correction.

The order fact keeps only an order's first line. Here the last log file that names a product
for an order replaces what earlier files said about it. Lines are reduced in two aggregations
that combine before each shuffle, and ids are looked up afterwards, once per order and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.model import DIM_CUSTOMER, DIM_PRODUCT, ORDER_DIMENSIONS
from starforge.operators.facts import BROADCAST_DIM_ROWS, hot_key_tuples, lookup_id
from starforge.plans.order_star import grow_order_dimension
from starforge.plans.warehouse import Warehouse
from starforge.sources.tables import overwrite


def latest_order_lines(log: DataFrame) -> DataFrame:
    """One row per order and product: its lines and amount in the last log file, and the customer of the first of them.

    Lines of one file that differ in nothing but line_no count once. Lines without an
    order_id are left out.
    """
    key = ["order_id", "product_name", "category"]
    content = [*key, "log_file", "order_date", "customer_name", "region", "amount"]
    lines = log.where("order_id is not null").groupBy(*content).agg(F.min("line_no").alias("line_no"))
    per_file = lines.groupBy(*key, "log_file").agg(
        F.count("*").alias("lines"),
        F.sum("amount").alias("amount"),
        F.min(F.struct("line_no", "order_date", "customer_name", "region")).alias("first"),
    )
    last = per_file.groupBy(*key).agg(F.max_by(F.struct("lines", "amount", "first", "log_file"), "log_file").alias("l"))
    return last.select(*key, "l.lines", "l.amount", "l.log_file", "l.first.*")


def load_order_lines(spark: SparkSession, log: DataFrame, wh: Warehouse) -> DataFrame:
    """Grow both order dimensions by all lines of `log`, then write its order line fact; returns the fact as stored.

    Lines without an order_id go to the table `quarantined_order_lines`.
    """
    session.prepare(spark)
    dims = {spec: grow_order_dimension(spark, log, wh, spec) for spec in ORDER_DIMENSIONS}
    overwrite(log.where("order_id is null"), wh.path("quarantined_order_lines"))
    rows = latest_order_lines(log)
    for spec in (DIM_CUSTOMER, DIM_PRODUCT):
        size = dims[spec].count()
        hot = hot_key_tuples(rows, list(spec.keys)) if size > BROADCAST_DIM_ROWS else None
        rows = lookup_id(rows, dims[spec], spec, hot=hot, salt_from=["log_file", "line_no"], dim_rows=size)
    path = wh.path("fact_order_line")
    overwrite(rows.select("order_id", "product_id", "customer_id", "order_date", "amount", "lines"), path)
    return spark.read.parquet(path)
