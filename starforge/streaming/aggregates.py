"""Running reports over a stream of landed event log lines.

Each micro-batch lands its unseen lines and then renews the partial result of
the receive days it touched, from all lines those days hold. A partial result
replaces its earlier version, so a repeated micro-batch changes nothing, a line
counts once however often it lands, and lines may land in any order. Reading a
report combines the partial results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge import session
from starforge.operators.staging import LINE_KEY
from starforge.sources.tables import overwrite
from starforge.streaming.landing import land, landed_lines

# A line counts for its hour only if it lands at most this long after the hour ends.
LATENESS_HOURS = 24


def _start(
    source: DataFrame, columns: list[str], root: str, partial: Callable[[DataFrame], DataFrame], available_now: bool
) -> StreamingQuery:
    spark = session.prepare(source.sparkSession)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        days = land(batch, f"{root}/lines").days
        if days:
            valid = landed_lines(spark, f"{root}/lines", days).where("valid")
            overwrite(partial(valid), f"{root}/partial_results", partition_by=("receive_date",))

    rows = source.select(*LINE_KEY, "timestamp", "received_at", *columns)
    writer = rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_hourly_counts(source: DataFrame, root: str, *, available_now: bool = True) -> StreamingQuery:
    """Maintain event counts per (UTC hour, event) below the folder `root`.

    A line counts for its hour when it lands at most 24 hours after the hour
    ends; later lines are counted as dropped.
    """
    on_time = F.col("received_at") <= F.col("window_start") + F.expr(f"INTERVAL {LATENESS_HOURS + 1} HOURS")

    def per_day(lines: DataFrame) -> DataFrame:
        hours = lines.withColumn("window_start", F.date_trunc("hour", "event_timestamp"))
        return hours.groupBy("receive_date", "window_start", "event").agg(
            F.count_if(on_time).alias("events"), F.count_if(~on_time).alias("dropped_late")
        )

    return _start(source, ["event"], root, per_day, available_now)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """(window_start, event, events, dropped_late) over all lines landed so far."""
    parts = spark.read.parquet(f"{root}/partial_results")
    return parts.groupBy("window_start", "event").agg(
        F.sum("events").alias("events"), F.sum("dropped_late").alias("dropped_late")
    )


def start_new_members(source: DataFrame, root: str, *, available_now: bool = True) -> StreamingQuery:
    """Maintain the member keys and line counts of each receive day below the folder `root`."""

    def per_day(lines: DataFrame) -> DataFrame:
        return lines.groupBy("receive_date", "dl_member_id").agg(
            F.count("*").alias("lines"), F.min(F.struct(*LINE_KEY)).alias("first_line")
        )

    return _start(source, ["dl_member_id"], root, per_day, available_now)


def new_members_per_day(spark: SparkSession, root: str, member_dim: DataFrame) -> DataFrame:
    """(receive_date, new_members, lines): one row per receive day with valid lines.

    A key is new when the member dimension lacks it. It belongs to the receive day
    of its first line by (log_file, line_no), whenever that line landed.
    """
    parts = spark.read.parquet(f"{root}/partial_results").withColumn("receive_date", F.col("receive_date").cast("string"))
    firsts = parts.groupBy("dl_member_id").agg(F.min_by("receive_date", "first_line").alias("receive_date"))
    known = member_dim.select(F.col("dl_member_id").alias("_known"))
    new = firsts.join(known, firsts["dl_member_id"].eqNullSafe(known["_known"]), "left_anti")
    counts = new.groupBy("receive_date").agg(F.count("*").alias("new_members"))
    lines = parts.groupBy("receive_date").agg(F.sum("lines").alias("lines"))
    return lines.join(counts, "receive_date", "left").select(
        "receive_date", F.coalesce("new_members", F.lit(0)).cast("bigint").alias("new_members"), "lines"
    )
