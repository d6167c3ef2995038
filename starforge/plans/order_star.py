"""Order star loads: customer and product dimensions and the cumulative order fact.

The order fact keeps one row per order_id. Stored rows always win over the
log, and within the log the first line by (log_file, line_no) wins, so later
lines and corrected amounts of an order are dropped. New fact rows are appended
to the stored fact, which leaves every stored row untouched. Which orders are
stored is looked up in a set of their ids, so a load does not read the whole fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge import session
from starforge.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER_COLUMNS,
    FACT_ORDER_SCHEMA,
    ORDER_DIMENSIONS,
    ORDER_STAR_COLUMNS,
    DimensionSpec,
)
from starforge.operators.checks import publish_if_valid
from starforge.operators.dimensions import new_dimension_rows
from starforge.operators.facts import first_line_per_order, order_fact_rows
from starforge.plans.warehouse import Warehouse
from starforge.sources.id_sets import stored_ids, without_ids
from starforge.sources.tables import append, delete_own_folder, overwrite


def grow_order_dimension(
    spark: SparkSession, log: DataFrame, wh: Warehouse, spec: DimensionSpec, *, fresh: bool = False
) -> DataFrame:
    """Append the log's unseen (name, attribute) pairs to one dimension; return it whole."""
    path = wh.path(spec.name)
    stored = spark.createDataFrame([], spec.schema) if fresh else wh.dimension(spark, spec)
    work = wh.scratch(f"{spec.name}_ids")
    added = new_dimension_rows(log, stored, spec, work_dir=work)
    if fresh:
        overwrite(added, path)
    else:
        append(added, path)
    delete_own_folder(spark, work)
    return spark.read.parquet(path).select(*spec.columns)


def load_orders(spark: SparkSession, log: DataFrame, wh: Warehouse, *, fresh: bool = False) -> DataFrame:
    """Load an order log into the order star; return the whole order fact as stored.

    The log may span any number of receive days: dimension ids and the choice of an
    order's first line follow arrival order, so the result equals one load per day.
    Rows that a load added name its receive_date; it is NULL for rows stored before.
    """
    session.prepare(spark)
    dims = {spec.name: grow_order_dimension(spark, log, wh, spec, fresh=fresh) for spec in ORDER_DIMENSIONS}
    orders = first_line_per_order(log)
    if not fresh:
        orders = without_ids(orders, "order_id", stored_ids(spark, wh.fact_order, "order_id", wh.fact_order_ids))
    added = order_fact_rows(orders, dims[DIM_CUSTOMER.name], dims[DIM_PRODUCT.name])
    if fresh:
        overwrite(added, wh.fact_order)
    else:
        append(added, wh.fact_order)
    stored_columns = T.StructType([*FACT_ORDER_SCHEMA.fields, T.StructField("receive_date", T.StringType())])
    return spark.read.schema(stored_columns).parquet(wh.fact_order)


def seed(spark: SparkSession, wh: Warehouse, dims: dict[str, DataFrame], fact: DataFrame | None) -> None:
    """Write given stored contents as the warehouse's order star tables."""
    for spec in ORDER_DIMENSIONS:
        if spec.name in dims:
            overwrite(dims[spec.name].select(*spec.columns), wh.path(spec.name))
    if fact is not None:
        overwrite(fact.select(*FACT_ORDER_COLUMNS), wh.fact_order)


def publish(spark: SparkSession, wh: Warehouse, published: Warehouse) -> DataFrame:
    """Publish the three order star tables that pass their checks; one status row each."""
    statuses = [
        (name, publish_if_valid(spark, wh.path(name), published.path(name), columns))
        for name, columns in ORDER_STAR_COLUMNS.items()
    ]
    return spark.createDataFrame(statuses, "table_name string, status string")
