"""Publishing jobs: staging load, upsert, day restatement and fact audits.

Jobs that change the published event fact take the path of the day-partitioned table
(`published`, see `plans.publish.create_fact_table`) and return the whole fact after the
change. fact_staging is the batch to publish.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.timestamps import compact_date
from starforge.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EVENT_TYPE,
    DIM_MEMBER,
    DIM_PRODUCT,
    DIM_STUDY,
    DIM_TIME,
    EVENT_DATE_COL,
    FACT_EVENT_COLUMNS,
)
from starforge.operators.checks import CheckFailed, null_counts
from starforge.operators.staging import stage_events
from starforge.plans import daily_load, erasure, event_star, publish, restatement
from starforge.sources import day_table
from starforge.sources.logs import read_event_log_files
from starforge.sources.tables import written
from starforge.jobs.common import activity_log, new_warehouse, stored_dimensions, table

log = logging.getLogger(__name__)


def _fact(spark: SparkSession, published: str) -> DataFrame:
    return publish.read_fact(spark, published).select(*FACT_EVENT_COLUMNS)


def fact_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load fact_staging into the staging table, replacing it; return it as stored."""
    wh = new_warehouse(spark, "staging")
    publish.load_table(table(spark, tables_dir, "fact_staging"), wh.fact_staging)
    return publish.read_fact(spark, wh.fact_staging).select(*FACT_EVENT_COLUMNS)


def fact_event_merge(spark: SparkSession, tables_dir: str, published: str) -> DataFrame:
    """Upsert fact_staging into the published fact."""
    batch = table(spark, tables_dir, "fact_staging")
    publish.merge_into_fact(spark, published, batch, new_warehouse(spark, "merge").scratch("merged_days"))
    return _fact(spark, published)


def event_fact_publish(spark: SparkSession, tables_dir: str, published: str) -> DataFrame:
    """Publish fact_staging end to end: table, staging, checks, then the upsert."""
    wh = new_warehouse(spark, "publish")
    batch = table(spark, tables_dir, "fact_staging")
    publish.publish_fact_batch(spark, batch, published, wh.fact_staging, wh.scratch("merged_days"))
    return _fact(spark, published)


def fact_event_day_restate(spark: SparkSession, tables_dir: str, published: str) -> DataFrame:
    """Replace every day of fact_staging in the published fact by the staged rows."""
    publish.restate_days(spark, published, table(spark, tables_dir, "fact_staging"))
    return _fact(spark, published)


def event_fact_compaction(spark: SparkSession, path: str) -> DataFrame:
    """Merge the small files that frequent loads left in an event fact kept as a day table; return its rows."""
    report = day_table.compact_days(spark, path, publish.STORED_FACT_SCHEMA, EVENT_DATE_COL)
    days, before, after = report.agg(F.count("*"), F.sum("files_before"), F.sum("files_after")).first()
    log.info("%s: %s files of %s days before, %s after", path, before, days, after)
    return day_table.read_days(spark, path, publish.STORED_FACT_SCHEMA, EVENT_DATE_COL).select(*FACT_EVENT_COLUMNS)


def event_warehouse_daily_load(
    spark: SparkSession, tables_dir: str, published: str, log_folder: str | None = None
) -> DataFrame:
    """Run the daily job for every receive day, up to the published fact.

    The log is read from the daily CSV files of `log_folder`, or from the table without one.
    A batch that fails its checks raises and leaves the published fact unchanged.
    """
    wh = new_warehouse(spark, "daily_load")
    event_star.seed_dimensions(spark, wh, stored_dimensions(spark, tables_dir))
    lines = written(read_event_log_files(spark, log_folder), "event-log") if log_folder else activity_log(spark, tables_dir)
    if not daily_load.publish_receive_days(spark, lines, wh, published):
        raise CheckFailed("a receive day's fact batch failed its checks")
    return _fact(spark, published)


def fact_event_late_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published facts whose event id would change if the log's events joined their days."""
    return restatement.renumbered_facts(stage_events(activity_log(spark, tables_dir)), table(spark, tables_dir, "event_fact"))


def deleted_member_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log after members who deleted their account are erased from log, dimension and fact."""
    tables = [table(spark, tables_dir, name) for name in ("activity_log", "member_dim", "event_fact")]
    return erasure.erase_deleted_members(spark, *tables, new_warehouse(spark, "erasure"))


def fact_not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL rows per mandatory column of the staged batch, in one pass."""
    return null_counts(table(spark, tables_dir, "fact_staging"), FACT_EVENT_COLUMNS)


def merge_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the rows an upsert of fact_staging would update, insert or leave alone."""
    return publish.merge_change_summary(table(spark, tables_dir, "event_fact"), table(spark, tables_dir, "fact_staging"))


def fact_event_id_collisions(spark: SparkSession, tables_dir: str, published: str) -> DataFrame:
    """Event ids held by two or more rows of the published fact after the upsert of fact_staging."""
    merged = fact_event_merge(spark, tables_dir, published)
    return (
        merged.groupBy("fact_event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.max(F.substring("fact_event_id", 1, 8) != compact_date(F.col("event_timestamp"))).alias(
                "date_mismatch"
            ),
        )
        .where(F.col("copies") >= 2)
    )


def _integrity(fact: DataFrame, fact_name: str, column: str, dim: DataFrame, dim_id: str) -> DataFrame:
    # The fact is reduced to its distinct ids with their row counts before the
    # join, so the join only sees one row per id.
    ids = fact.groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    known = dim.select(F.col(dim_id).alias("_known")).distinct()
    marked = ids.join(known, ids["_id"] == known["_known"], "left")
    orphan = F.col("_id").isNotNull() & F.col("_known").isNull()
    return marked.agg(
        F.lit(f"{fact_name}.{column}").alias("check_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.count_if(orphan).cast("bigint").alias("distinct_orphans"),
    )


def fact_referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL ids and orphan ids of each fact foreign key against its dimension."""
    event_fact = table(spark, tables_dir, "event_fact")
    order_fact = table(spark, tables_dir, "order_fact")
    checks = [
        ("event_fact", event_fact, DIM_MEMBER, "member_dim"),
        ("event_fact", event_fact, DIM_EVENT_TYPE, "event_type_dim"),
        ("event_fact", event_fact, DIM_STUDY, "study_dim"),
        ("event_fact", event_fact, DIM_DATE, "date_dim"),
        ("event_fact", event_fact, DIM_TIME, "time_dim"),
        ("order_fact", order_fact, DIM_CUSTOMER, "customer_dim"),
        ("order_fact", order_fact, DIM_PRODUCT, "product_dim"),
    ]
    parts = [
        _integrity(fact, name, spec.id_col, table(spark, tables_dir, dim_table), spec.id_col)
        for name, fact, spec, dim_table in checks
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def event_fact_denormalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact with its five ids turned back into natural keys."""
    fact = table(spark, tables_dir, "event_fact")
    lookups = [
        (DIM_MEMBER, "member_dim"),
        (DIM_EVENT_TYPE, "event_type_dim"),
        (DIM_STUDY, "study_dim"),
        (DIM_DATE, "date_dim"),
        (DIM_TIME, "time_dim"),
    ]
    rows = fact
    for spec, dim_table in lookups:
        dim = table(spark, tables_dir, dim_table).select(
            F.col(spec.id_col).alias(f"_d_{spec.id_col}"), F.col(spec.keys[0]).alias(spec.keys[0])
        )
        rows = rows.join(dim, rows[spec.id_col] == dim[f"_d_{spec.id_col}"], "left").drop(f"_d_{spec.id_col}")
    return rows.select("fact_event_id", "event_timestamp", "dl_member_id", "event", "dl_study_id", "date", "time")


def event_fact_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct members and distinct studies per date and event type."""
    fact = table(spark, tables_dir, "event_fact")
    dates = table(spark, tables_dir, "date_dim").select(F.col("date_id").alias("_date_id"), "date")
    types = table(spark, tables_dir, "event_type_dim").select(F.col("event_type_id").alias("_type_id"), "event")
    rows = fact.join(dates, fact["date_id"] == dates["_date_id"], "left").join(
        types, fact["event_type_id"] == types["_type_id"], "left"
    )
    return rows.groupBy("date", "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.when(F.col("study_id") != 1, F.col("study_id"))).alias("studies"),
    )
