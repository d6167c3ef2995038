"""Export jobs: daily CSV logs of the staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.exports import export_daily_logs
from starforge.jobs.common import new_warehouse, staged_log


def event_log_daily_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV log per UTC event day; one summary row per day."""
    wh = new_warehouse(spark, "daily_export")
    return export_daily_logs(spark, staged_log(spark, tables_dir), wh.path("event_logs"))
