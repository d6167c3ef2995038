"""Staging of landed event log lines.

A staged line is a distinct (log_file, line_no) whose event time is valid. It
keeps every raw column and adds the UTC instant, its date key and its time key.
Lines with a missing or unparseable event time are quarantined instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import timestamps as ts
from starforge.operators.joins import join_checked
from starforge.sources.tables import written

LINE_KEY = ("log_file", "line_no")
# Neighbouring lines that a task sorts and writes when copies are removed.
LINES_PER_TASK = 300_000
# Neighbouring lines that are searched for copies together.
LINE_GROUP = 64


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (log_file, line_no); a line that landed twice is kept once.

    Lines that landed twice are identical, so whichever copy survives is the same.
    """
    return log.dropDuplicates(list(LINE_KEY))


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add event_timestamp, date and time; invalid event times give NULLs."""
    instant = ts.parse_event_time(F.col("timestamp"))
    return lines.withColumn("event_timestamp", instant).withColumns(
        {"date": ts.date_key(F.col("event_timestamp")), "time": ts.time_key(F.col("event_timestamp"))}
    )


def stage_events(log: DataFrame, where: Column | None = None) -> DataFrame:
    """The staged event log: distinct lines with a valid event time, all columns kept.

    Copies of a line are identical rows, so row predicates (validity, and the
    optional `where` on raw columns) are applied before de-duplication: they
    reach the Parquet scan and shrink the de-duplication shuffle.
    """
    rows = log if where is None else log.where(where)
    valid = with_event_time(rows).where(F.col("event_timestamp").isNotNull())
    return distinct_lines(valid)


def quarantine_of(lines: DataFrame) -> DataFrame:
    """The rejected rows of distinct, parsed lines: raw time and reason."""
    reason = (
        F.when(F.col("event_timestamp").isNotNull(), F.lit("undated file"))
        .when(F.col("timestamp").isNull(), F.lit("missing"))
        .otherwise(F.lit("unparseable"))
    )
    return lines.where("not valid").select(
        "log_file", "line_no", F.col("timestamp").alias("raw_timestamp"), reason.alias("reason")
    )


def write_quarantine(lines: DataFrame, path: str, days: list[str | None]) -> None:
    """Store the rejected ones of all parsed lines of `days`; other receive days stay as they are."""
    # A row without a line for each day makes the write replace days that reject nothing any more.
    marks = lines.sparkSession.createDataFrame([(d,) for d in days], "receive_date string")
    rejected = with_receive_date(quarantine_of(lines)).unionByName(marks, allowMissingColumns=True)
    writer = rejected.hint("rebalance", "receive_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("receive_date").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """(log_file, line_no, raw_timestamp, reason) of all rejected lines."""
    return spark.read.parquet(path).where("line_no is not null").drop("receive_date")


def on_days(days: list[str | None], day: Column | None = None) -> Column:
    """Whether receive_date, or `day`, is one of `days`, where None stands for files without a day in their name."""
    day = F.col("receive_date") if day is None else day
    dated = day.isin([d for d in days if d is not None])
    return dated | day.isNull() if None in days else dated


def with_receive_date(df: DataFrame) -> DataFrame:
    """Add receive_date, the YYYY-MM-DD day named in log_file."""
    return df.withColumn("receive_date", ts.receive_day(F.col("log_file")))


def receive_days(log: DataFrame) -> list[str | None]:
    """The receive days of some log lines; None stands for files without a day in their name."""
    # Names are read from the distinct files, which are few, and not from every line.
    files = log.select("log_file").distinct()
    return [r[0] for r in with_receive_date(files).select("receive_date").distinct().collect()]


def parsed_lines(log: DataFrame) -> DataFrame:
    """Distinct lines with their event time, their receive day and whether the time is valid."""
    lines = with_receive_date(with_event_time(distinct_lines(log)))
    return lines.withColumn("valid", F.col("event_timestamp").isNotNull())


def first_copies(rows: DataFrame) -> DataFrame:
    """Of the copies of each line the one with the lowest `_age`, with its receive_date, arranged by day.

    Counting the lines of each file tells how to divide them into equal ranges of neighbouring lines.
    So copies meet in one shuffle, and a task has one range however many lines there are.
    """
    earlier = Window.orderBy("receive_date", "log_file").rowsBetween(Window.unboundedPreceding, -1)
    counts = with_receive_date(rows.groupBy("log_file").agg(F.count("*").alias("_lines")))
    files = written(
        counts.select(F.col("log_file").alias("_file"), "receive_date", "_lines", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")),
        "log-files",
    )
    total = files.agg(F.sum("_lines")).first()[0] or 0
    tasks = max(total // LINES_PER_TASK + 1, min(rows.sparkSession.sparkContext.defaultParallelism, total // 10_000 + 1))
    placed = join_checked(rows.drop("receive_date"), files, lambda a, b: a["log_file"].eqNullSafe(b["_file"]))
    place = F.col("_before") + F.coalesce(F.pmod("line_no", "_lines"), F.lit(0))
    # Each task gets about as many neighbouring lines. Hashed blocks would leave some tasks with several times as many.
    task = F.least(F.floor(place * tasks / max(total, 1)), F.lit(tasks - 1)).cast("int")
    spread = placed.withColumns({"_task": task, "_group": F.floor(place / LINE_GROUP)}).repartitionById(tasks, "_task")
    # Copies have the same place, so they follow each other in their group.
    near = Window.partitionBy("_group", "_task").orderBy(*LINE_KEY, "_age")
    again = reduce(lambda a, b: a & b, [F.lag(c).over(near).eqNullSafe(F.col(c)) for c in LINE_KEY])
    first = F.lag("_age").over(near).isNull() | ~again
    return spread.withColumn("_first", first).where("_first").drop("_first", "_file", "_lines", "_before", "_task", "_group")


def write_lines(log: DataFrame, path: str, stored: DataFrame | None = None) -> None:
    """Write the distinct lines of `log`, parsed, by receive day, replacing the days written as a whole.

    Parsed lines in `stored` stay beside them, unless `log` brings the same line again.
    """
    rows = log.withColumn("_age", F.lit(0))
    if stored is not None:
        rows = rows.unionByName(stored.select(*log.columns, F.lit(1).alias("_age")))
    parsed = with_event_time(first_copies(rows).drop("_age")).withColumn("valid", F.col("event_timestamp").isNotNull())
    write_days(parsed, path)


def write_days(lines: DataFrame, path: str) -> None:
    """Replace whole receive days by rows that are arranged by day already."""
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("receive_date").parquet(path)


def compared_days(log: DataFrame, stored: DataFrame) -> DataFrame:
    """(receive_date, changed, others, again): whether `log` brings a day lines that `stored` lacks or has
    otherwise, whether `stored` has further lines of that day, and whether it has some that `log` sends again.

    Only keys and digests of the lines are shuffled.
    """
    # A digest passes over NULLs, so it is told where they are.
    digest = F.xxhash64(*log.columns, *[F.isnull(c) for c in log.columns])
    sent = log.select(*LINE_KEY, digest.alias("_sent"))
    held = stored.select(*LINE_KEY, digest.alias("_held"))
    lines = sent.unionByName(held, allowMissingColumns=True).groupBy(*LINE_KEY)
    both = with_receive_date(lines.agg(F.max("_sent").alias("_sent"), F.max("_held").alias("_held")))
    news = F.col("_sent").isNotNull() & ~F.col("_sent").eqNullSafe(F.col("_held"))
    again = F.col("_sent").isNotNull() & F.col("_held").isNotNull()
    return both.groupBy("receive_date").agg(
        F.max(news).alias("changed"), F.max(F.isnull("_sent")).alias("others"), F.max(again).alias("again")
    )
