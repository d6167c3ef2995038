"""Erasure of members who deleted their account, as privacy rules demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import DIM_MEMBER
from starforge.operators.joins import join_checked
from starforge.operators.staging import distinct_lines, with_event_time
from starforge.plans.warehouse import Warehouse
from starforge.sources.tables import overwrite, written


def erased_members(lines: DataFrame) -> DataFrame:
    """(erased): member keys with a deletion and no later join, by event time.

    Lines without a valid event time decide nothing. Keys compare as exact text.
    """
    at = lambda event: F.max(F.when(F.col("event") == event, F.col("event_timestamp")))
    last = with_event_time(lines).groupBy("dl_member_id").agg(
        at("member_delete").alias("left"), at("member_join").alias("joined")
    )
    gone = F.col("left").isNotNull() & (F.col("joined").isNull() | (F.col("joined") <= F.col("left")))
    return last.where(F.col("dl_member_id").isNotNull() & gone).select(F.col("dl_member_id").alias("erased"))


def erase_deleted_members(
    spark: SparkSession, log: DataFrame, member_dim: DataFrame, event_fact: DataFrame, wh: Warehouse
) -> DataFrame:
    """Write log, member dimension and event fact without the erased members; returns the log.

    Lines by an erased member go; in other lines, fields that name one become NULL.
    Erasing the result again changes nothing.
    """
    lines = distinct_lines(log)
    erased = written(erased_members(log), "erased-members")
    left = join_checked(lines, erased, lambda a, b: a["dl_member_id"] == b["erased"], "left_anti")
    for column in ("dl_matched_with", "dl_attendee_id"):
        marked = join_checked(left, erased, lambda a, b: a[column] == b["erased"], "left")
        left = marked.withColumn(column, F.when(F.col("erased").isNull(), F.col(column))).drop("erased")
    overwrite(left.select(*log.columns), wh.path("event_log"))

    of_key = lambda a, b: a["dl_member_id"] == b["erased"]
    overwrite(join_checked(member_dim, erased, of_key, "left_anti"), wh.path(DIM_MEMBER.name))
    ids = written(join_checked(member_dim, erased, of_key, "left_semi").select(F.col("member_id").alias("gone")), "erased-ids")
    overwrite(join_checked(event_fact, ids, lambda a, b: a["member_id"] == b["gone"], "left_anti"), wh.fact_event)
    return spark.read.parquet(wh.path("event_log"))
