"""Day-partitioned tables that take many small appends and are compacted now and then.

A day's rows lie in `{day column}=D/generation=G`, and only the latest generation of a day
counts. Appends add files to it. Compaction writes a day's rows to few files aside and renames
their folder to the next generation, in one step. So readers see every row exactly once at any
time, also after a compaction that stopped half-way; the next one does the remaining days.

Compaction deletes nothing, as readers may still be using the earlier generations. Remove
them by the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import session
from starforge.sources.locks import one_at_a_time
from starforge.sources.tables import delete_own_folder

GENERATION = "generation"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
MERGED = "_merged-into-"


def _fs(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def generations(spark: SparkSession, path: str) -> dict[str, int]:
    """The latest generation of each day that the table holds."""
    found = _fs(spark, path).globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*/{GENERATION}=*"))
    latest: dict[str, int] = {}
    for status in found or []:
        folder = status.getPath()
        day = folder.getParent().getName().partition("=")[2]
        latest[day] = max(latest.get(day, 0), int(folder.getName().partition("=")[2]))
    return latest


def read_days(spark: SparkSession, path: str, schema: T.StructType, day_col: str, days: dict[str, int] | None = None) -> DataFrame:
    """The table's rows, or those of some days given with their generations."""
    days = generations(spark, path) if days is None else days
    if not days:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{day_col}={day}/{GENERATION}={g}" for day, g in sorted(days.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def append_days(rows: DataFrame, path: str, day_col: str) -> None:
    """Append rows to their days."""
    spark = session.prepare(rows.sparkSession)
    with one_at_a_time(spark, f"{path}/_lock") as check:
        # One row per day of the table, so small enough to broadcast.
        latest = spark.createDataFrame(list(generations(spark, path).items()), f"_day string, {GENERATION} int")
        day = F.coalesce(F.col(day_col).cast("string"), F.lit(NO_DAY))
        placed = rows.join(F.broadcast(latest), day == F.col("_day"), "left").drop("_day").fillna(0, [GENERATION])
        check()
        placed.hint("rebalance", day_col).write.mode("append").partitionBy(day_col, GENERATION).parquet(path)


def _files(spark: SparkSession, folder: str) -> tuple[int, int, bool]:
    """Number and bytes of a folder's data files, and whether they are just as a compaction left them."""
    statuses = _fs(spark, folder).listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder))
    sizes = {s.getPath().getName(): s.getLen() for s in statuses}
    data = [size for name, size in sizes.items() if not name.startswith(("_", "."))]
    return len(data), sum(data), f"{MERGED}{len(data)}" in sizes


def compact_days(
    spark: SparkSession, path: str, schema: T.StructType, day_col: str, *, file_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Merge the files of each day that has more of them than its size needs.

    Returns (day, files_before, files_after) for every day of the table. Days whose files are
    large enough, or that gained none since they were merged, keep their files.
    """
    session.prepare(spark)
    side = f"{path}/_merging-{uuid.uuid4().hex[:12]}"
    fs, to_path = _fs(spark, path), spark._jvm.org.apache.hadoop.fs.Path
    with one_at_a_time(spark, f"{path}/_lock") as check:
        latest = generations(spark, path)
        files = {day: _files(spark, f"{path}/{day_col}={day}/{GENERATION}={g}") for day, g in latest.items()}
        small = {day: latest[day] for day, (n, size, merged) in files.items() if not merged and n > max(1, size // file_bytes)}
        after = {day: n for day, (n, _, _) in files.items()}
        if small:
            rows = read_days(spark, path, schema, day_col, small)
            # Adaptive execution keeps a small day in one task, hence one file, and splits large ones.
            rows.hint("rebalance", day_col).write.partitionBy(day_col).parquet(side)
            for day, generation in small.items():
                merged = f"{side}/{day_col}={day}"
                after[day] = _files(spark, merged)[0]
                fs.create(to_path(f"{merged}/{MERGED}{after[day]}")).close()
                check()
                if not fs.rename(to_path(merged), to_path(f"{path}/{day_col}={day}/{GENERATION}={generation + 1}")):
                    raise OSError(f"could not publish the merged files of {day}")
            delete_own_folder(spark, side)
    report = [(None if day == NO_DAY else day, files[day][0], after[day]) for day in sorted(latest)]
    return spark.createDataFrame(report, "day string, files_before int, files_after int")
