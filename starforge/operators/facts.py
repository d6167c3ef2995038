"""Fact builders: the event fact and the cumulative order fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timestamps import date_key, fact_event_id, receive_day, time_key
from starforge.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    EVENT_DIMENSIONS,
    FACT_EVENT_COLUMNS,
    FACT_ORDER_COLUMNS,
)
from starforge.operators.lookups import BROADCAST_DIM_ROWS, hot_key_tuples, hot_keys, lookup_id
from starforge.operators.time_order import number_by_time

# Total order of a batch's events: by instant, ties broken by arrival.
EVENT_ORDER = ["event_timestamp", "log_file", "line_no"]


def resolve_event_ids(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the five natural keys of staged rows for surrogate ids.

    Every row is kept; a key a dimension lacks gives a NULL id, which the
    not-null check rejects before publishing.
    """
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [dims[spec.name].select(F.lit(spec.name).alias("d")) for spec in EVENT_DIMENSIONS],
    ).groupBy("d").count()
    found = {r["d"]: r["count"] for r in counts.collect()}
    sizes = {spec.name: found.get(spec.name, 0) for spec in EVENT_DIMENSIONS}
    large = [spec for spec in EVENT_DIMENSIONS if sizes[spec.name] > BROADCAST_DIM_ROWS]
    hot = hot_keys(staged, [spec.keys[0] for spec in large]) if large else {}
    rows = staged
    for spec in EVENT_DIMENSIONS:
        rows = lookup_id(
            rows,
            dims[spec.name],
            spec,
            hot=hot.get(spec.keys[0]),
            salt_from=["log_file", "line_no"],
            dim_rows=sizes[spec.name],
        )
    return rows


def build_event_fact(
    staged: DataFrame,
    dims: dict[str, DataFrame],
    *,
    batch_col: str | None = None,
) -> DataFrame:
    """The event fact of a staged batch.

    Rows are numbered 1..n by (instant, log_file, line_no) over the whole batch
    (or per `batch_col` value), and fact_event_id is the row's UTC date,
    '_', and that number with at least four digits. The counter does not
    restart at midnight.
    """
    extra = [batch_col] if batch_col else []
    # Numbering shuffles its rows, so they carry only the keys that cannot be derived
    # again; dates, times and ids are added afterwards.
    rows = staged.select(*EVENT_ORDER, "dl_member_id", "event", "dl_study_id", *extra)
    numbered = number_by_time(rows, "_position", batch_col=batch_col)
    instant = F.col("event_timestamp")
    resolved = resolve_event_ids(numbered.withColumns({"date": date_key(instant), "time": time_key(instant)}), dims)
    return resolved.withColumn("fact_event_id", fact_event_id(instant, F.col("_position"))).select(
        *FACT_EVENT_COLUMNS, *extra
    )


def first_line_per_order(log: DataFrame) -> DataFrame:
    """The first line by (log_file, line_no) of each order_id; NULL ids form one order.

    The min over a struct led by the line position is combined map-side, so an
    order with very many lines is reduced before the shuffle.
    """
    first = F.min(
        F.struct(
            "log_file", "line_no", "order_date", "customer_name", "region", "product_name", "category", "amount"
        )
    ).alias("_f")
    return log.groupBy("order_id").agg(first).select("order_id", "_f.*")


def order_fact_rows(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows of orders, each given by its first line.

    receive_date, as YYYYMMDD, is the day whose log brought that line.
    """
    rows = orders
    for spec, dim in ((DIM_CUSTOMER, dim_customer), (DIM_PRODUCT, dim_product)):
        size = dim.count()
        hot = hot_key_tuples(orders, list(spec.keys)) if size > BROADCAST_DIM_ROWS else None
        rows = lookup_id(rows, dim, spec, hot=hot, salt_from=["log_file", "line_no"], dim_rows=size)
    return rows.select(*FACT_ORDER_COLUMNS, F.regexp_replace(receive_day(F.col("log_file")), "-", "").alias("receive_date"))
