"""Reading CSV files whose fields may hold line breaks, several tasks to a file.

A line break ends a record only outside quotes, which is the case exactly if the number of
quote characters before it is even. So files are read as plain lines, in splits of any size.
The quotes of each split are counted first; running sums over the splits then tell whether a
split begins inside quotes and how many records begin before it. Each task counts along the
lines that it reads, so only the lines of records with line breaks are shuffled, to be put
together again. Each record is parsed on its own. Where no record has a line break and no line is
blank, as in most logs, lines are records and nothing has to be counted along them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.joins import join_checked
from starforge.sources.tables import written

_SPLIT = ["_path", "_split"]
# Records of one file of which those with line breaks are put together in one task.
RECORD_BLOCK = 1_000_000


def _running(values: np.ndarray, begins: np.ndarray, carried: int) -> np.ndarray:
    """Running sums that start again wherever `begins` is true; `carried` belongs to the rows before the first start."""
    total = np.cumsum(values)
    before = np.where(begins, total - values, -carried)
    last = np.maximum.accumulate(np.where(begins, np.arange(len(values)), -1))
    return total - np.where(last < 0, -carried, before[last])


def _with_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A task reads its splits one after the other and each from its first line to its last.
    split, quotes_seen, even_seen, odd_seen = None, 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch["_path"].dictionary_encode()
        path, start = paths.indices.to_numpy(), batch["_split"].to_numpy()
        begins = np.append(True, (path[1:] != path[:-1]) | (start[1:] != start[:-1]))
        begins[0] = split != (paths[0].as_py(), start[0])
        quotes, filled = batch["_quotes"].to_numpy(), ~batch["_blank"].to_numpy(zero_copy_only=False)
        seen = _running(quotes, begins, quotes_seen)
        outside = (seen - quotes) % 2 == 0
        even = _running((filled & outside).astype("int64"), begins, even_seen)
        odd = _running((filled & ~outside).astype("int64"), begins, odd_seen)
        split, quotes_seen, even_seen, odd_seen = (paths[-1].as_py(), start[-1]), seen[-1], even[-1], odd[-1]
        counts = [pa.array(c) for c in (seen - quotes, even, odd)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *counts], [*batch.schema.names, "_before", "_even", "_odd"])


def _text_lines(spark: SparkSession, paths: list[str], *columns: Column) -> DataFrame:
    """Every line with its file, its split, its place there and its quotes, and `columns` of its text `value`."""
    quotes = (F.length("value") - F.length(F.translate("value", '"', ""))).cast("long")
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.when(F.contains("value", F.lit('"')), quotes).otherwise(F.lit(0).cast("long")).alias("_quotes"),
        F.col("value").isin("", "\r").alias("_blank"),
        *columns,
    )


def _lines(spark: SparkSession, paths: list[str], *columns: Column) -> DataFrame:
    """The text lines with running counts.

    `_before` has the quotes before the line in its split. `_even` and `_odd` count the lines up to
    this one, blank ones aside, that have an even or odd number of quotes before them.
    """
    text = _text_lines(spark, paths, *columns)
    counts = [T.StructField(c, T.LongType()) for c in ("_before", "_even", "_odd")]
    return text.mapInArrow(_with_running_counts, T.StructType([*text.schema.fields, *counts]))


def _counted_splits(lines: DataFrame, even: Column, odd: Column) -> DataFrame:
    return lines.groupBy(*_SPLIT).agg(
        F.sum("_quotes").alias("quotes"),
        even.alias("even"),
        odd.alias("odd"),
        F.max(F.col("_quotes") % 2 == 1).alias("_broken"),
        F.max("_blank").alias("_blanks"),
        F.min("_at").alias("_first"),
    )


def _split_offsets(splits: DataFrame) -> DataFrame:
    """Per split: whether it begins inside quotes, and the records before it in its file and in earlier parts of its log."""
    in_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    in_log = Window.partitionBy("_log").orderBy("_path", "_split").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    opened = splits.withColumn("_log", log_name("_path")).withColumn("_inside", before("quotes", in_file) % 2)
    begun = opened.withColumn("begun", F.when(F.col("_inside") == 0, F.col("even")).otherwise(F.col("odd")))
    # Each part has a header of its own, which is no data.
    counted = begun.withColumn("data", F.col("begun") - (F.col("_split") == 0).cast("long"))
    return counted.select(
        F.col("_path").alias("_path_of"),
        F.col("_split").alias("_split_of"),
        "_inside",
        "_broken",
        "_first",
        before("begun", in_file).alias("_begun"),
        (before("data", in_log) - before("data", in_file)).alias("_earlier"),
    )


def log_name(path: str) -> Column:
    """The name of a CSV file, or of the `.csv` folder that holds it as a part."""
    return F.regexp_extract(path, r"([^/]*\.csv)(/[^/]+)?$", 1)


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, record, earlier, text): every record of some CSV files, numbered from 0, the header, in its file.

    `earlier` counts the data records in earlier parts of the same log. Quotes must come in
    pairs: a field that holds a quote, a comma or a line break stands in quotes, with its own
    quotes doubled. Blank lines between records are skipped.
    """
    same = lambda a, b: (a["_path"] == b["_path_of"]) & (a["_split"] == b["_split_of"])
    splits = written(_counted_splits(_text_lines(spark, paths), F.count("*"), F.lit(0).cast("long")), "csv-lines")
    if splits.where(F.col("_broken") | F.col("_blanks")).isEmpty():
        lines = spark.read.option("lineSep", "\n").text(paths).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_at"),
            "value",
        )
        placed = join_checked(lines, written(_split_offsets(splits), "csv-splits"), same)
        record = F.col("_begun") + F.col("_at") - F.col("_first")
        return placed.select(F.col("_path").alias("path"), record.alias("record"), F.col("_earlier").alias("earlier"), _without_cr("value").alias("text"))
    offsets = written(_split_offsets(_counted_splits(_lines(spark, paths), F.max("_even"), F.max("_odd"))), "csv-splits")
    outside = (F.col("_before") + F.col("_inside")) % 2 == 0
    placed = join_checked(_lines(spark, paths, F.col("value").alias("_line")), offsets, same).where(~(outside & F.col("_blank")))
    record = F.col("_begun") + F.when(F.col("_inside") == 0, F.col("_even")).otherwise(F.col("_odd")) - 1
    whole = outside & (F.col("_quotes") % 2 == 0)
    lines = placed.select(
        F.col("_path").alias("path"), record.alias("record"), F.col("_earlier").alias("earlier"), "_split", "_at", "_line", whole.alias("_whole")
    )
    texts = lines.where("_whole").select("path", "record", "earlier", F.col("_line").alias("text"))
    if not offsets.where("_broken").isEmpty():
        # Only records with line breaks have to meet their other lines. They move in blocks,
        # so that a task has records of few files, as those that read the files do.
        block = F.floor(F.col("record") / RECORD_BLOCK).alias("_block")
        parts = lines.where("not _whole").select("*", block).repartition("path", "_block").groupBy("path", "_block", "record").agg(
            F.min_by("earlier", "_split").alias("earlier"), F.sort_array(F.collect_list(F.struct("_split", "_at", "_line"))).alias("l")
        )
        texts = texts.unionByName(parts.select("path", "record", "earlier", F.array_join("l._line", "\n").alias("text")))
    # Files with CRLF line ends keep the CR of a record's last line.
    return texts.withColumn("text", _without_cr("text"))


def _without_cr(text: str) -> Column:
    return F.when(F.endswith(text, F.lit("\r")), F.regexp_replace(text, "\r$", "")).otherwise(F.col(text))


def with_fields(records: DataFrame, count: int) -> DataFrame:
    """Add `_values`: the first `count` fields of each record's text as an array; empty and absent fields are NULL."""
    options = {
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    parsed = records.withColumn("_fields", F.from_csv("text", ", ".join(f"c{i} string" for i in range(count)), options))
    return parsed.withColumn("_values", F.array(*[F.nullif(F.col(f"_fields.c{i}"), F.lit("")) for i in range(count)])).drop("_fields")
