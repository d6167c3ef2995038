"""Helpers shared by the jobs: reading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starforge import session
from starforge.model import EVENT_DIMENSIONS, ORDER_DIMENSIONS
from starforge.operators.staging import stage_events
from starforge.plans.warehouse import Warehouse

# Stored tables that hold each dimension in an input folder.
STORED_DIMENSION_TABLES = {
    "dim_member": "member_dim",
    "dim_event_type": "event_type_dim",
    "dim_study": "study_dim",
    "dim_date": "date_dim",
    "dim_time": "time_dim",
    "dim_customer": "customer_dim",
    "dim_product": "product_dim",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables (`{name}.parquet`).

    Days and times are derived in UTC, so the session is prepared first.
    """
    session.prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return table(spark, tables_dir, "activity_log")


def staged_log(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """The staged event log of a folder's activity_log, computed without writing.

    `where` restricts it to lines a report needs, before de-duplication.
    """
    return stage_events(activity_log(spark, tables_dir), where)


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return table(spark, tables_dir, "order_log")


def stored_dimensions(spark: SparkSession, tables_dir: str, specs=EVENT_DIMENSIONS) -> dict[str, DataFrame]:
    return {
        spec.name: table(spark, tables_dir, STORED_DIMENSION_TABLES[spec.name]).select(*spec.columns)
        for spec in specs
    }


def stored_order_dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return stored_dimensions(spark, tables_dir, ORDER_DIMENSIONS)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse folder for one job run, below the checkpoint root."""
    session.prepare(spark)
    return Warehouse(session.new_work_dir(spark, label))
