"""Exporting staged events as daily CSV logs.

Each UTC event day becomes one CSV log whose header lists, in sorted order, the
raw fields that occur on that day, like the files the service itself writes.
Days with the same field set are written by one Spark job, partitioned by day,
and each day's folder is then renamed to event_log_YYYYMMDD.csv.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.timestamps import compact_date
from starforge.model import RAW_EVENT_FIELDS
from starforge.sources.tables import written

# RFC 4180 quoting: quotes are doubled, so other CSV readers read the files too.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    # Keys differ by surrounding spaces, so white space is kept as written.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_daily_logs(spark: SparkSession, staged: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV log per UTC event day; return (event_day, rows, columns) per day."""
    # Staged once; the summary and every set of columns read the written rows.
    rows = written(staged.select(*RAW_EVENT_FIELDS, compact_date(F.col("event_timestamp")).alias("event_day")), "export-rows")
    presence = rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(F.col(c).isNotNull()).alias(c) for c in RAW_EVENT_FIELDS]
    )
    # One row per day, so this summary is small whatever the data volume.
    days = presence.collect()
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    summary = []
    for day in days:
        present = tuple(c for c in RAW_EVENT_FIELDS if day[c])
        groups[present].append(day["event_day"])
        summary.append((day["event_day"], int(day["rows"]), ",".join(present)))
    staging_dir = f"{out_dir.rstrip('/')}/_by_day-{uuid.uuid4().hex[:12]}"
    for columns, day_list in groups.items():
        (
            rows.where(F.col("event_day").isin(day_list))
            .select(*columns, "event_day")
            # Day-aligned, evenly sized partitions: a few files per day.
            .hint("rebalance", "event_day")
            .write.mode("append")
            .options(**CSV_OPTIONS)
            .partitionBy("event_day")
            .csv(staging_dir)
        )
    _rename_day_folders(spark, staging_dir, out_dir)
    return spark.createDataFrame(summary, "event_day string, rows bigint, columns string")


def _rename_day_folders(spark: SparkSession, staging_dir: str, out_dir: str) -> None:
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(staging_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging_dir)):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("event_day="):
            day = name.split("=", 1)[1]
            target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/event_log_{day}.csv")
            # An earlier export of the day moves aside, so a reader never sees a mix of both.
            if fs.exists(target):
                old = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/_replaced-{uuid.uuid4().hex[:12]}-{day}")
                if not fs.rename(target, old):
                    raise OSError(f"could not replace {target}")
            if not fs.rename(status.getPath(), target):
                raise OSError(f"could not move the export of {day} to {target}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging_dir), True)


def read_daily_log(spark: SparkSession, path: str) -> DataFrame:
    """Read one exported daily log back, every field as text."""
    header = first_line(spark, _first_part(spark, path)).split(",")
    schema = ", ".join(f"`{c}` string" for c in header)
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def _first_part(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted(
        s.getPath().toString() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)) if s.getPath().getName().endswith(".csv")
    )
    return parts[0]


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, read directly from storage (no Spark job)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return (line or "").lstrip("﻿")
