"""Publishing event facts and dimensions to warehouse tables.

The published event fact is a Parquet table partitioned by `event_date`, the
UTC day of event_timestamp. Because the timestamp is part of the upsert key, a
staged row can only match a stored row of its own day, so an upsert reads and
rewrites only the days the batch touches; all other day partitions keep their
files. The merged days are written to a side folder first and then swapped in
by dynamic partition overwrite, so a failed swap can be repeated.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import session
from starforge.model import (
    DIMENSION_REGISTRY,
    EVENT_DATE_COL,
    FACT_EVENT_COLUMNS,
    FACT_EVENT_KEY,
    FACT_EVENT_SCHEMA,
)
from starforge.operators.checks import CheckFailed, require_not_null, require_unique
from starforge.operators.dimensions import missing_keys
from starforge.sources.tables import delete_own_folder, table_exists

log = logging.getLogger(__name__)

STORED_FACT_SCHEMA = T.StructType(
    list(FACT_EVENT_SCHEMA.fields) + [T.StructField(EVENT_DATE_COL, T.DateType(), True)]
)


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn(EVENT_DATE_COL, F.to_date(F.col("event_timestamp")))


def create_fact_table(spark: SparkSession, path: str) -> None:
    """Create the day-partitioned seven-column fact table unless it exists."""
    session.prepare(spark)
    if table_exists(spark, path):
        return
    spark.createDataFrame([], STORED_FACT_SCHEMA).write.partitionBy(EVENT_DATE_COL).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its day partition column."""
    return spark.read.schema(STORED_FACT_SCHEMA).parquet(path)


def load_table(df: DataFrame, path: str, *, mode: str = "overwrite", partitioned: bool = True) -> int:
    """Load a fact batch into a table (replace by default, or append) and report its rows.

    The timestamp is typed, and the table is partitioned by UTC event day. The
    loaded row count is taken from the written files' footers, not a data pass.
    """
    typed = df.withColumn("event_timestamp", F.col("event_timestamp").cast("timestamp"))
    rows = with_event_date(typed).select(*FACT_EVENT_COLUMNS, EVENT_DATE_COL)
    before = read_fact(df.sparkSession, path).count() if mode == "append" and table_exists(df.sparkSession, path) else 0
    writer = (rows.hint("rebalance", EVENT_DATE_COL) if partitioned else rows).write.mode(mode)
    if partitioned:
        writer = writer.partitionBy(EVENT_DATE_COL)
    if mode == "overwrite":
        # Replacing the staging table replaces all of it, not only the days written.
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)
    loaded = read_fact(df.sparkSession, path).count() - before
    log.info("loaded %d rows into %s", loaded, path)
    return loaded


def check_batch(batch: DataFrame) -> None:
    """A publishable batch has no NULL in any of the seven columns and a unique key."""
    require_not_null(batch, FACT_EVENT_COLUMNS)
    require_unique(batch, FACT_EVENT_KEY)


def touched_days(batch: DataFrame) -> list:
    """The UTC days a batch covers; one value per day, so the list stays small."""
    return [r[0] for r in batch.select(F.to_date("event_timestamp").alias("d")).distinct().collect()]


def merge_into_fact(spark: SparkSession, fact_path: str, batch: DataFrame, work_dir: str, *, checked: bool = False) -> None:
    """Upsert a batch on (event_timestamp, fact_event_id), touching only its days.

    The merged days are first written to a new folder below `work_dir`, which
    is removed once they are swapped in.

    A stored row with a matching batch row takes that row's five ids; batch
    rows without a match are inserted; nothing is deleted. A repeated or NULL
    batch key rejects the whole batch before anything is written. A batch that is
    `checked` already is not checked again.
    """
    if not checked:
        require_unique(batch, FACT_EVENT_KEY)
    days = touched_days(batch)
    if not days:
        return
    merged = merged_days(spark, fact_path, batch, days)
    side = f"{work_dir.rstrip('/')}/merged-days-{uuid.uuid4().hex[:12]}"
    merged.hint("rebalance", EVENT_DATE_COL).write.mode("overwrite").partitionBy(EVENT_DATE_COL).parquet(side)
    swap_in_days(spark, side, fact_path)
    delete_own_folder(spark, side)


def merged_days(spark: SparkSession, fact_path: str, batch: DataFrame, days: list) -> DataFrame:
    """The touched days after the upsert: stored rows without a match, plus the batch.

    Only the day partitions in `days` of the stored fact are read.
    """
    source = with_event_date(batch.select(*FACT_EVENT_COLUMNS))
    target = read_fact(spark, fact_path).where(F.col(EVENT_DATE_COL).isin(days))
    keys = source.select(*[F.col(k).alias(f"_src_{k}") for k in FACT_EVENT_KEY])
    cond = (target["event_timestamp"] == keys["_src_event_timestamp"]) & (
        target["fact_event_id"] == keys["_src_fact_event_id"]
    )
    kept = target.join(keys, cond, "left_anti")
    return kept.unionByName(source.select(*kept.columns))


def swap_in_days(spark: SparkSession, day_folder: str, fact_path: str) -> None:
    """Replace the fact's day partitions with those of a side folder; others stay."""
    (
        read_fact(spark, day_folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_DATE_COL)
        .parquet(fact_path)
    )


def restate_days(spark: SparkSession, fact_path: str, batch: DataFrame) -> None:
    """Replace every day the batch covers with the batch's rows; other days stay."""
    rows = with_event_date(batch.select(*FACT_EVENT_COLUMNS))
    writer = rows.hint("rebalance", EVENT_DATE_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(EVENT_DATE_COL).parquet(fact_path)


def publish_fact_batch(
    spark: SparkSession, batch: DataFrame, fact_path: str, staging_path: str, work_dir: str
) -> bool:
    """Ensure the fact table, load staging, check the batch, then merge it.

    Returns False, leaving the fact unchanged, when a check fails.
    """
    create_fact_table(spark, fact_path)
    load_table(batch, staging_path)
    staged = read_fact(spark, staging_path).select(*FACT_EVENT_COLUMNS)
    try:
        check_batch(staged)
    except CheckFailed as exc:
        log.warning("batch not published: %s", exc)
        return False
    merge_into_fact(spark, fact_path, staged, work_dir, checked=True)
    return True


def merge_change_summary(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per UTC day: source rows that would update or insert, target rows left untouched.

    reused_ids counts inserted rows whose fact_event_id the target already
    holds under another timestamp. Only target rows of the source's days are
    matched by key (a key includes the timestamp, so no other day can match),
    and only target ids with a source id's date prefix are looked up; all other
    target days are counted from their rows alone.
    """
    day_of = lambda df: F.col(EVENT_DATE_COL) if EVENT_DATE_COL in df.columns else F.to_date("event_timestamp")
    src = source.select("event_timestamp", "fact_event_id", F.to_date("event_timestamp").alias("event_date"))
    days = [r[0] for r in src.select("event_date").distinct().collect()]
    prefixes = [r[0] for r in src.select(F.substring("fact_event_id", 1, 8)).distinct().collect()]
    in_days = target.where(day_of(target).isin(days)).select(
        "event_timestamp", "fact_event_id", day_of(target).alias("_day")
    )
    tgt_keys = in_days.select(
        F.col("event_timestamp").alias("_t_ts"), F.col("fact_event_id").alias("_t_id"), F.lit(True).alias("_hit")
    ).distinct()
    tgt_ids = (
        target.where(F.substring("fact_event_id", 1, 8).isin(prefixes))
        .select(F.col("fact_event_id").alias("_r_id"))
        .distinct()
        .withColumn("_reused", F.lit(True))
    )
    marked = src.join(
        tgt_keys, (src["event_timestamp"] == tgt_keys["_t_ts"]) & (src["fact_event_id"] == tgt_keys["_t_id"]), "left"
    ).join(tgt_ids, src["fact_event_id"] == tgt_ids["_r_id"], "left")
    per_day_src = marked.groupBy("event_date").agg(
        F.count_if(F.col("_hit").isNotNull()).alias("updated"),
        F.count_if(F.col("_hit").isNull()).alias("inserted"),
        F.count_if(F.col("_hit").isNull() & F.col("_reused").isNotNull()).alias("reused_ids"),
    )
    src_keys = src.select(F.col("event_timestamp").alias("_m_ts"), F.col("fact_event_id").alias("_m_id")).distinct()
    matched = (
        in_days.join(src_keys, (in_days["event_timestamp"] == src_keys["_m_ts"]) & (in_days["fact_event_id"] == src_keys["_m_id"]), "left_semi")
        .groupBy(F.col("_day").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    per_day_tgt = (
        target.groupBy(day_of(target).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(matched, "event_date", "left")
        .select("event_date", (F.col("_rows") - F.coalesce(F.col("_matched"), F.lit(0))).alias("untouched"))
    )
    result = per_day_src.join(per_day_tgt, "event_date", "full")
    return result.select(
        "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("updated", "inserted", "untouched", "reused_ids")],
    )


def _read_dimension_file(spark: SparkSession, path: str, spec) -> DataFrame:
    # Every field is read as text so keys stay as written; an id written as
    # 3.0 is read through DECIMAL, which a direct BIGINT cast would reject.
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in spec.columns])
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
    return raw.select(F.col(spec.id_col).cast("decimal(20,0)").cast("bigint").alias(spec.id_col), *spec.keys)


def publish_dimension_folder(
    spark: SparkSession, folder: str, targets: dict[str, str], work_dir: str
) -> DataFrame:
    """Append each registered dimension file's new keys to its table.

    Files whose stem is not in the registry are skipped. For each registered
    file, only rows whose key the target lacks (NULL equal to NULL) are
    appended, so publishing the same folder twice appends nothing. A file that gives a new
    key the id of another one is refused with an error, before its table changes. Returns the
    appended rows as (dimension, surrogate_id, natural_key), kept below `work_dir`.
    """
    session.prepare(spark)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reports = []
    for status in sorted(fs.listStatus(jvm_path), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not name.endswith(".csv"):
            log.info("skipping %s: not a CSV file", name)
            continue
        stem = name[: -len(".csv")]
        spec = DIMENSION_REGISTRY.get(stem)
        if spec is None or stem not in targets:
            log.info("skipping %s: no registered dimension", name)
            continue
        # A key repeated within the file is one key, with its smallest id.
        repeated = _read_dimension_file(spark, status.getPath().toString(), spec).groupBy(*spec.keys)
        rows = repeated.agg(F.min(spec.id_col).alias(spec.id_col)).select(*spec.columns)
        target = spark.read.parquet(targets[stem]).select(*spec.columns)
        # The new rows are fixed in a side folder before the append, so the
        # report does not re-run the anti join against the grown table.
        side = f"{work_dir}/{stem}"
        missing_keys(rows, target, spec).write.mode("overwrite").parquet(side)
        rows = spark.read.parquet(side)
        taken = target.select(F.col(spec.id_col).alias("_taken"))
        twice = rows.groupBy(F.col(spec.id_col).alias("_taken")).count().where("count > 1").select("_taken")
        clash = rows.join(taken.unionByName(twice), F.col(spec.id_col).eqNullSafe(F.col("_taken")), "left_semi")
        clashing = [tuple(r) for r in clash.limit(5).collect()]
        if clashing:
            raise ValueError(f"{name}: ids that already belong to another {stem} key, such as {clashing}")
        spark.read.parquet(side).write.mode("append").parquet(targets[stem])
        reports.append(
            spark.read.parquet(side).select(
                F.lit(stem).alias("dimension"),
                F.col(spec.id_col).alias("surrogate_id"),
                F.col(spec.keys[0]).alias("natural_key"),
            )
        )
    if not reports:
        return spark.createDataFrame([], "dimension string, surrogate_id bigint, natural_key string")
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
