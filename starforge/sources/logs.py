"""Sources for raw daily logs.

A daily event log file is a UTF-8 CSV whose header is the sorted list of the
fields that occurred that day, so headers differ from day to day. Reading such
files in one scan would bind columns by position and shift values, so files are
grouped by header, each group is read with a declared all-text schema, and the
groups are aligned by name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.model import EVENT_LOG_SCHEMA, ORDER_LOG_SCHEMA
from starforge.operators.joins import join_checked
from starforge.sources.csv_records import log_name, read_records, with_fields

# Files whose headers are read from storage at the same time.
HEADER_THREADS = 32


def union_by_name(frames: list[DataFrame], sort_columns: bool = True) -> DataFrame:
    """Stack frames with different columns, aligned by name; absent columns are NULL."""
    if not frames:
        raise ValueError("nothing to union")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    if sort_columns:
        result = result.select(*sorted(result.columns))
    return result


def list_files(spark: SparkSession, root: str, suffix: str, recursive: bool = False) -> list[str]:
    """Files below a folder whose names end with `suffix`, sorted."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(jvm_path, recursive)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            found.append(str(status.getPath().toString()))
    return sorted(found)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    # Only the header line decides a file's schema; it is read straight from
    # storage, without a Spark job per file. Names may stand in quotes.
    from starforge.plans.exports import first_line

    line = first_line(spark, path)
    return tuple(next(csv.reader([line]))) if line else ()


def _parts(spark: SparkSession, path: str) -> list[str]:
    """A CSV file itself, or the part files of a `.csv` folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_folder = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()
    return list_files(spark, path, ".csv") if is_folder else [path]


def _headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        return dict(zip(paths, pool.map(lambda p: _header(spark, p), paths), strict=True))


def read_csv_logs(
    spark: SparkSession, paths: list[str], line_breaks: bool = True, known: set[str] | None = None
) -> DataFrame:
    """Read CSV log files whose headers differ into one name-aligned table.

    Every field is text and an empty one NULL, so keys such as `007` or `NA` stay exactly as
    written, and values are bound to columns by name. Columns come out sorted by name.
    `log_file` is the name of the file, or of the `.csv` folder that holds it as a part, and
    `line_no` the 1-based data line; files that carry both columns keep their own. Large
    files are split over several tasks. Fields may hold line breaks if all quotes come in
    pairs; set `line_breaks` to False for files that break this rule. A file that has none
    of the `known` columns, if given, is refused with an error.
    """
    headers = _headers(spark, [part for path in paths for part in _parts(spark, path)])
    strange = [path for path, header in headers.items() if known and header and not known & set(header)]
    if strange:
        raise ValueError(f"no known column in {', '.join(strange[:5])}")
    return _records(spark, headers) if line_breaks else _lines(spark, headers)


def _records(spark: SparkSession, headers: dict[str, tuple[str, ...]]) -> DataFrame:
    columns = sorted({c for h in headers.values() for c in h})
    uri = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    named = {}
    for path, header in headers.items():
        whole = uri(path).getFileSystem(conf).makeQualified(uri(path)).toUri().toString()
        # Where each column stands in this file; -1 finds nothing.
        places = [header.index(c) if c in header else -1 for c in columns]
        # Local paths are written file:/x or file:///x, depending on who lists them.
        for name in {whole, re.sub("^file:/+", "file:/", whole), re.sub("^file:/+", "file:///", whole)}:
            named[name] = (name, places, {"log_file", "line_no"} <= set(header))
    files = spark.createDataFrame(list(named.values()), "file string, places array<int>, carried boolean")
    width = max(map(len, headers.values()))
    records = read_records(spark, list(headers)).where("record > 0")
    rows = with_fields(join_checked(records, files, lambda a, b: a["path"] == b["file"]), max(width, 1))
    values = {c: F.get("_values", F.get("places", F.lit(i))) for i, c in enumerate(columns)}
    own = {"log_file": log_name("path"), "line_no": F.col("earlier") + F.col("record")}
    for name, value in own.items():
        values[name] = F.when(F.col("carried"), values[name].try_cast("long") if name == "line_no" else values[name]).otherwise(value) if name in values else value
    return rows.select(*[values[c].alias(c) for c in sorted(values)])


def _lines(spark: SparkSession, headers: dict[str, tuple[str, ...]]) -> DataFrame:
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in headers.items():
        groups[header].append(path)
    placed, unplaced = [], []
    for header, members in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        frame = (
            spark.read.option("header", True)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .schema(schema)
            .csv(members)
        )
        if {"log_file", "line_no"} <= set(header):
            placed.append(frame.withColumn("line_no", F.col("line_no").try_cast("long")))
        else:
            # Scan position of each row: (file, split start, id within the split).
            unplaced.append(
                frame.select(
                    "*",
                    log_name(F.input_file_name()).alias("log_file"),
                    F.input_file_name().alias("_part"),
                    F.col("_metadata.file_block_start").alias("_split"),
                    F.monotonically_increasing_id().alias("_mid"),
                )
            )
    if unplaced:
        placed.append(_with_line_numbers(union_by_name(unplaced)))
    return union_by_name(placed)


def _with_line_numbers(df: DataFrame) -> DataFrame:
    # CSV rows carry no line index, so rows are numbered by their position in
    # the scan of each log: (part file, split start, id within the split).
    from starforge.operators.numbering import number_rows

    numbered = number_rows(df, order_by=["_part", "_split", "_mid"], out_col="line_no", group_by=["log_file"])
    return numbered.drop("_part", "_split", "_mid")


def daily_files(spark: SparkSession, root: str, kind: str, days: Iterable[str] | None = None) -> list[str]:
    """The CSV files of the daily logs `{kind}_YYYYMMDD*.csv` below a folder.

    A log is one file or a folder of part files. `days` (YYYYMMDD or YYYY-MM-DD) names
    the receive days to read; without it all are read.
    """
    wanted = None if days is None else {d.replace("-", "") for d in days}
    found = []
    for path in list_files(spark, root, ".csv", recursive=True):
        name = re.search(rf"[/=]{kind}_(\d{{8}})[^/]*\.csv(/[^/]+)?$", path)
        if name and (wanted is None or name[1] in wanted):
            found.append(path)
    return found


def read_event_log_files(
    spark: SparkSession, root: str, days: Iterable[str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """The daily event logs of a folder as landed log lines, for all receive days or those given."""
    return _read_days(spark, root, "event_log", days, line_breaks, EVENT_LOG_SCHEMA)


def read_order_log_files(
    spark: SparkSession, root: str, days: Iterable[str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """The daily order logs of a folder with declared types, for all receive days or those given."""
    return _read_days(spark, root, "order_log", days, line_breaks, ORDER_LOG_SCHEMA)


def _read_days(
    spark: SparkSession, root: str, kind: str, days: Iterable[str] | None, line_breaks: bool, schema: T.StructType
) -> DataFrame:
    # Fields that no file of these days has are NULL; a value of another type than declared is NULL too.
    files = daily_files(spark, root, kind, days)
    if not files:
        return spark.createDataFrame([], schema)
    raw = read_csv_logs(spark, files, line_breaks, known={f.name for f in schema.fields})
    return raw.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_landed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed log files as one table of the columns that occur, sorted by name.

    Headers may differ from file to file; values are bound by name, absent
    columns are NULL. Line numbers and landing times are typed; all other fields stay text.
    """
    raw = read_csv_logs(spark, paths)
    return raw.select(*[F.col(c).try_cast("timestamp").alias(c) if c == "received_at" else F.col(c) for c in raw.columns])
