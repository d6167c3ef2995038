"""Loading event files that other systems hand over: the caller gives the date, not the file name.

The staged table is partitioned by load date, and loading a date again replaces only that
date. Records whose event time is missing or unparseable are stored as quarantined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import session
from starforge.model import EVENT_LOG_SCHEMA
from starforge.operators.joins import join_checked
from starforge.operators.staging import with_event_time
from starforge.sources.logs import read_csv_logs
from starforge.sources.tables import overwrite

# What a record of an event file can hold.
RECORD_COLUMNS = tuple(f.name for f in EVENT_LOG_SCHEMA.fields if f.name not in ("log_file", "line_no", "received_at"))


def load_event_files(spark: SparkSession, files: Mapping[str, str], path: str) -> None:
    """Load CSV event files into the staged table at `path`; `files` gives each file its date (YYYYMMDD).

    Headers may be quoted and fields may hold line breaks. Columns that a file lacks are NULL,
    as are empty fields. `row_index` is a record's place in its file, from 0. A date takes one
    file. Raises ValueError, before anything is written, for files without any known column.
    """
    session.prepare(spark)
    names = {name.rstrip("/").rsplit("/", 1)[-1]: date for name, date in files.items()}
    twice = [d for d, n in Counter(files.values()).items() if n > 1]
    if twice or len(names) < len(files):
        raise ValueError(f"each date takes one file with a name of its own; repeated: {twice or 'a file name'}")
    raw = read_csv_logs(spark, list(files), known=set(RECORD_COLUMNS))
    dates = spark.createDataFrame(list(names.items()), "_name string, load_date string")
    columns = [(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(c) for c in RECORD_COLUMNS]
    records = join_checked(raw, dates, lambda a, b: a["log_file"] == b["_name"]).select(
        "load_date", (F.col("line_no") - 1).alias("row_index"), *columns
    )
    parsed = with_event_time(records).withColumn("valid", F.col("event_timestamp").isNotNull())
    # A row without a record for each date makes the write replace dates whose new file is empty.
    marks = dates.select("load_date")
    # The tasks that read the files have few dates each, so nothing is shuffled for the write.
    overwrite(parsed.unionByName(marks, allowMissingColumns=True), path, partition_by=("load_date",))


def _records(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.withColumn("load_date", F.col("load_date").cast(T.StringType()))


def staged_records(spark: SparkSession, path: str) -> DataFrame:
    """The records with a valid event time, with their load date and place in the file."""
    columns = ["load_date", "row_index", *RECORD_COLUMNS, "event_timestamp", "date", "time"]
    return _records(spark, path).where("valid").select(*columns)


def quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    """(load_date, row_index, raw_timestamp) of the records without a valid event time."""
    return _records(spark, path).where("not valid").select("load_date", "row_index", F.col("timestamp").alias("raw_timestamp"))
