"""Landed log lines as a table that holds every line once, however often it is delivered.

A stream may deliver a line twice, deliver a whole micro-batch again after a
restart, and bring lines of a receive day long after most of that day. So no
time limit decides what counts as a copy: each micro-batch is compared with the
stored lines of its own receive days, and only unseen lines are appended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import timestamps as ts
from starforge.operators import staging
from starforge.sources.tables import table_exists


@dataclass(frozen=True)
class Landing:
    """What a micro-batch brought: its receive days and its latest landing time."""

    days: list[str | None]
    latest: dt.datetime | None


def landed_lines(spark: SparkSession, path: str, days: list[str | None] | None = None) -> DataFrame:
    """The landed lines, of some receive days only if `days` is given."""
    stored = spark.read.parquet(path)
    lines = stored.withColumns({"receive_date": F.col("receive_date").cast("string"), "valid": F.col("valid").cast("boolean")})
    return lines if days is None else lines.where(staging.on_days(days))


def land(batch: DataFrame, path: str) -> Landing:
    """Append the batch's unseen lines, partitioned by receive day and validity.

    The days are those of all lines of the batch, seen or not. Whatever is derived
    from them is therefore derived again when a micro-batch is repeated.
    """
    spark = batch.sparkSession
    files = batch.groupBy("log_file").agg(F.max("received_at").alias("latest"))
    # One row per receive day.
    found = staging.with_receive_date(files).groupBy("receive_date").agg(F.max("latest").alias("latest")).collect()
    if not found:
        return Landing([], None)
    days = sorted((r.receive_date for r in found), key=lambda d: d or "")
    rows = batch.withColumn("_age", F.lit(1))
    if table_exists(spark, path):
        # Only the keys of landed lines meet the batch, in the shuffle that brings its own copies together.
        landed = landed_lines(spark, path, days).select(*staging.LINE_KEY, F.lit(0).alias("_age"))
        rows = rows.unionByName(landed, allowMissingColumns=True)
    unseen = staging.first_copies(rows).where("_age = 1").drop("_age")
    # A line of a file without a day in its name belongs to no load; it is landed as rejected.
    instant = ts.parse_event_time(F.col("timestamp"))
    valid = F.col("event_timestamp").isNotNull() & F.col("receive_date").isNotNull()
    lines = unseen.withColumn("event_timestamp", instant).withColumn("valid", valid)
    lines.write.mode("append").partitionBy("receive_date", "valid").parquet(path)
    return Landing(days, max((r.latest for r in found if r.latest), default=None))
