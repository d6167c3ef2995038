"""Data quality reports on landed and staged event log lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import canonical
from starforge.functions.timestamps import receive_day
from starforge.model import EVENT_DIMENSIONS, KNOWN_EVENT_TYPES, RAW_EVENT_FIELDS


def late_event_report(staged: DataFrame) -> DataFrame:
    """Per receive day: staged lines, lines whose event day is earlier, and how far back."""
    rows = staged.select(
        F.to_date(receive_day(F.col("log_file"))).alias("_receive"), F.to_date("event_timestamp").alias("_day")
    )
    per_day = rows.groupBy("_receive").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_day") < F.col("_receive")).cast("bigint").alias("late_lines"),
        F.min("_day").alias("_earliest"),
    )
    return per_day.select(
        F.date_format("_receive", "yyyy-MM-dd").alias("receive_date"),
        "lines",
        "late_lines",
        F.date_format("_earliest", "yyyy-MM-dd").alias("earliest_event_date"),
        F.when(F.col("late_lines") > 0, F.datediff("_receive", "_earliest")).otherwise(F.lit(0)).cast("int").alias(
            "max_days_late"
        ),
    )


def duplicate_event_report(log: DataFrame) -> DataFrame:
    """Event contents delivered on two or more distinct lines, with the first line.

    Contents are equal if all nine raw fields are, NULL equal to NULL. They are compared by
    digest, so the free text of the log stays out of the shuffles.
    """
    fields = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in RAW_EVENT_FIELDS]
    content = F.unhex(F.sha2(F.concat(*fields), 256)).alias("_content")
    # Lines that landed twice are identical.
    lines = log.select("log_file", "line_no", "dl_member_id", "event", "timestamp", content).distinct()
    first = F.min(F.struct("log_file", "line_no", "dl_member_id", "event", "timestamp")).alias("_first")
    grouped = lines.groupBy("_content").agg(F.count(F.lit(1)).alias("copies"), first)
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.log_file").alias("first_log_file"),
        F.col("_first.line_no").alias("first_line_no"),
        "_first.dl_member_id",
        "_first.event",
        "_first.timestamp",
        "copies",
    )


def _key_pairs(staged_columns: list[Column]) -> list[Column]:
    # One row per dimension and staged row: the dimension's name and the row's key.
    pairs = [F.struct(F.lit(s.name).alias("d"), F.col(s.keys[0]).cast("string").alias("k")) for s in EVENT_DIMENSIONS]
    return [*staged_columns, F.explode(F.array(*pairs)).alias("_p")]


def _without_stored_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The rows (d, k, ...) whose key the stored dimension `d` lacks."""
    parts = [
        dims[s.name].select(F.lit(s.name).alias("_sd"), F.col(s.keys[0]).cast("string").alias("_sk")) for s in EVENT_DIMENSIONS
    ]
    stored = reduce(DataFrame.unionByName, parts)
    return rows.join(stored, (rows["d"] == stored["_sd"]) & rows["k"].eqNullSafe(stored["_sk"]), "left_anti")


def unresolved_key_audit(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: distinct staged keys the stored dimension lacks, and their rows."""
    counts = staged.select(*_key_pairs([])).groupBy("_p.d", "_p.k").agg(F.count("*").alias("_rows"))
    absent = _without_stored_keys(counts, dims).groupBy("d").agg(F.count("*").alias("n"), F.sum("_rows").alias("_rows"))
    names = staged.sparkSession.createDataFrame([(s.name, s.name.removeprefix("dim_")) for s in EVENT_DIMENSIONS], "d string, dimension string")
    return names.join(absent, "d", "left").select(
        "dimension",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("missing_keys"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def key_variant_audit(lines: DataFrame) -> DataFrame:
    """Member keys with several raw spellings that differ only by case or surrounding space."""
    spellings = (
        lines.where(F.col("dl_member_id").isNotNull())
        .groupBy("dl_member_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("canonical_member_id", canonical(F.col("dl_member_id")))
    )
    grouped = spellings.groupBy("canonical_member_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_lines").alias("lines"),
        F.min(F.struct("_lines", "dl_member_id")).alias("_rarest"),
    )
    return grouped.where(F.col("spellings") >= 2).select(
        "canonical_member_id",
        F.col("spellings").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("_rarest.dl_member_id").alias("rarest_spelling"),
    )


def event_type_conformance(staged: DataFrame) -> DataFrame:
    """Staged event names outside the seven known types, with a near-miss match."""
    known = list(KNOWN_EVENT_TYPES)
    odd = staged.where(F.col("event").isNull() | ~F.col("event").isin(known))
    counts = odd.groupBy("event").agg(F.count(F.lit(1)).alias("rows"))
    normal = canonical(F.col("event"))
    return counts.withColumn("close_match", F.when(normal.isin(known), normal))


def dimension_growth_by_day(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per receive day and dimension: keys first seen that day that the stored dimension
    lacks, and the day's staged rows carrying them.

    Rows are reduced to (dimension, key, day) counts before any join, so a key
    carried by very many rows is combined map-side.
    """
    per_day = (
        staged.select(*_key_pairs([receive_day(F.col("log_file")).alias("receive_date")]))
        .groupBy("_p.d", "_p.k", "receive_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    new = _without_stored_keys(per_day, dims)
    first = Window.partitionBy("d", "k")
    firsts = new.withColumn("_first_day", F.min("receive_date").over(first)).where(
        F.col("receive_date") == F.col("_first_day")
    )
    result = firsts.groupBy("receive_date", "d").agg(
        F.count(F.lit(1)).alias("new_keys"), F.sum("_rows").cast("bigint").alias("rows")
    )
    return result.select("receive_date", F.regexp_replace("d", "^dim_", "").alias("dimension"), "new_keys", "rows")
