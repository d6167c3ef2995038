"""Event star loads: staging, dimension growth and the event fact.

One run stages a set of landed log lines, grows the five dimensions with the
keys they lack, and builds the fact. Steps hand over through written tables, so
ids are fixed once written: a dimension is appended to and then read back
before the fact looks it up.

Dimension ids follow arrival order, (log_file, line_no). Log files are named
event_log_YYYYMMDD_..., so arrival order runs receive day by receive day, and
growing the dimensions once over many days gives the same ids as growing them
day by day. With `per_receive_day`, each receive day is its own fact batch:
its events are numbered 1..n and its output partition is replaced, so running
the same days again changes nothing and a run stopped between the dimension
and fact writes can simply be repeated.

Loads of different receive days may run at the same time, also from different
sessions. They grow the dimensions in turn, so a key that is new to several of
them gets one id, and no id is given twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.functions import timestamps as ts
from starforge.model import EVENT_DIMENSIONS, FACT_EVENT_COLUMNS, DimensionSpec
from starforge.operators import staging
from starforge.operators.dimensions import new_dimension_rows, new_rows_of_dimensions, null_safe_match
from starforge.operators.facts import build_event_fact
from starforge.plans.warehouse import Warehouse
from starforge.sources.locks import one_at_a_time
from starforge.sources.tables import add_files, append, delete_own_folder, overwrite, table_exists


def stage(spark: SparkSession, log: DataFrame, wh: Warehouse, *, whole_days: bool = False) -> DataFrame:
    """Stage landed lines into the warehouse and return the valid ones as stored.

    The staged log is partitioned by receive day. Lines join those that their day already
    holds, for instance from another collector; a line sent again replaces its earlier
    version. Only receive days that get some of their lines again, with news, are rewritten; days
    that only gain lines get further files. The result has the lines of this batch, or with `whole_days` all lines of its receive days. Lines with a missing or
    unparseable event time go to the quarantine table. Lines of files without a day in their
    name form a day of their own.
    """
    session.prepare(spark)
    schema = staging.parsed_lines(log).schema
    days = staging.receive_days(log)
    earlier = table_exists(spark, wh.staged_events)
    others = False
    if earlier:
        table = spark.read.schema(schema).parquet(wh.staged_events)
        found = staging.compared_days(log, table.where(staging.on_days(days))).collect()  # one row per day
        others = any(r.others for r in found)
        gained = [r.receive_date for r in found if r.changed and not r.again]
        changed = [r.receive_date for r in found if r.changed and r.again]
        for some, stored in ((gained, None), (changed, table.where(staging.on_days(changed)))):
            if some:
                side = wh.scratch("staged_days")
                staging.write_lines(log.where(staging.on_days(some, ts.receive_day(F.col("log_file")))), side, stored)
                if stored is None:
                    add_files(spark, side, wh.staged_events)
                else:
                    staging.write_days(spark.read.schema(schema).parquet(side), wh.staged_events)
                delete_own_folder(spark, side)
    else:
        staging.write_lines(log, wh.staged_events)
    # Another load may be staging its own days at the same time.
    stored = spark.read.schema(schema).parquet(wh.staged_events).where(staging.on_days(days))
    staging.write_quarantine(stored, wh.quarantine, days if earlier else [])
    if others and not whole_days:
        sent = log.select(*[F.col(c).alias(f"_sent_{c}") for c in staging.LINE_KEY])
        stored = stored.join(sent, null_safe_match(stored, sent, [(c, f"_sent_{c}") for c in staging.LINE_KEY]), "left_semi")
    return stored.where("valid").drop("valid")


def grow_dimension(
    spark: SparkSession, staged: DataFrame, wh: Warehouse, spec: DimensionSpec, *, fresh: bool = False
) -> DataFrame:
    """Append the batch's new keys to one stored dimension; return the whole dimension.

    With `fresh` the dimension starts empty and is created by this run.
    """
    path = wh.path(spec.name)
    with one_at_a_time(spark, wh.dimension_lock) as check:
        stored = spark.createDataFrame([], spec.schema) if fresh else wh.dimension(spark, spec)
        work = wh.scratch(f"{spec.name}_ids")
        added = new_dimension_rows(staged, stored, spec, work_dir=work)
        check()
        if fresh:
            overwrite(added, path)
        else:
            append(added, path)
        delete_own_folder(spark, work)
        return spark.read.parquet(path).select(*spec.columns)


def grow_dimensions(
    spark: SparkSession, staged: DataFrame, wh: Warehouse, *, fresh: bool = False
) -> dict[str, DataFrame]:
    """Grow all five dimensions from one pass over the batch; return them whole."""
    with one_at_a_time(spark, wh.dimension_lock) as check:
        stored = {
            spec: (spark.createDataFrame([], spec.schema) if fresh else wh.dimension(spark, spec))
            for spec in EVENT_DIMENSIONS
        }
        work = wh.scratch("dimension_ids")
        added = new_rows_of_dimensions(staged, stored, work_dir=work)
        check()
        for spec in EVENT_DIMENSIONS:
            if fresh:
                overwrite(added[spec.name], wh.path(spec.name))
            else:
                append(added[spec.name], wh.path(spec.name))
        delete_own_folder(spark, work)
        return {spec.name: spark.read.parquet(wh.path(spec.name)).select(*spec.columns) for spec in EVENT_DIMENSIONS}


def load_fact(
    spark: SparkSession,
    staged: DataFrame,
    dims: dict[str, DataFrame],
    path: str,
    wh: Warehouse,
    *,
    per_receive_day: bool,
) -> DataFrame:
    """Build the fact of a staged batch and write it; return the written rows."""
    if per_receive_day:
        rows = staged if "receive_date" in staged.columns else staging.with_receive_date(staged)
        fact = build_event_fact(rows, dims, batch_col="receive_date")
        overwrite(fact, path, partition_by=("receive_date",))
    else:
        fact = build_event_fact(staged, dims)
        overwrite(fact, path)
    return spark.read.parquet(path)


def initial_load(spark: SparkSession, log: DataFrame, wh: Warehouse) -> DataFrame:
    """First load into an empty warehouse: all five dimensions from scratch, one fact batch."""
    staged = stage(spark, log, wh)
    dims = grow_dimensions(spark, staged, wh, fresh=True)
    fact = load_fact(spark, staged, dims, wh.fact_event, wh, per_receive_day=False)
    return fact.select(*FACT_EVENT_COLUMNS)


def load_batch(spark: SparkSession, log: DataFrame, wh: Warehouse) -> DataFrame:
    """One batch against the stored dimensions: grow them, then build the whole-batch fact."""
    staged = stage(spark, log, wh)
    dims = grow_dimensions(spark, staged, wh)
    fact = load_fact(spark, staged, dims, wh.path("fact_event_batch"), wh, per_receive_day=False)
    return fact.select(*FACT_EVENT_COLUMNS)


def load_receive_days(spark: SparkSession, log: DataFrame, wh: Warehouse) -> DataFrame:
    """Load any number of receive days; equal to one daily load per day, in order.

    Each receive day's fact rows replace that day's partition of the fact, so
    the load can be repeated or resumed without duplicating facts. Lines that land
    after their day was loaded rebuild that day with all its lines; other days keep
    their files.
    """
    staged = stage(spark, log, wh, whole_days=True)
    dims = grow_dimensions(spark, staged, wh)
    fact = load_fact(spark, staged, dims, wh.fact_event, wh, per_receive_day=True)
    return fact.select(*FACT_EVENT_COLUMNS, F.col("receive_date").cast("string"))


def load_side_by_side(spark: SparkSession, logs: list[DataFrame], wh: Warehouse) -> DataFrame:
    """Load several logs of different receive days at the same time; return the fact of all of them."""
    with ThreadPoolExecutor(len(logs)) as pool:
        for load in [pool.submit(load_receive_days, spark, log, wh) for log in logs]:
            load.result()
    return spark.read.parquet(wh.fact_event).select(*FACT_EVENT_COLUMNS)


def dimension_usage(fact: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every key of the event dimensions with its id, whether `before` lacked it, and its number of facts."""
    ids = F.explode(F.array(*[F.struct(F.lit(s.name).alias("d"), F.col(s.id_col).cast("bigint").alias("i")) for s in EVENT_DIMENSIONS]))
    facts = fact.select(ids.alias("_p")).groupBy("_p.d", "_p.i").agg(F.count(F.lit(1)).alias("facts"))

    def keys(dims: dict[str, DataFrame], stored: bool) -> DataFrame:
        parts = [
            dims[s.name].select(
                F.lit(s.name).alias("d"), F.col(s.keys[0]).cast("string").alias("natural_key"), F.col(s.id_col).cast("bigint").alias("i")
            )
            for s in EVENT_DIMENSIONS
        ]
        return reduce(DataFrame.unionByName, parts).withColumn("stored", F.lit(stored))

    every = keys(before, True).unionByName(keys(after, False))
    grown = every.groupBy("d", "natural_key").agg(F.min("i").alias("i"), (~F.max("stored")).alias("is_new"))
    return grown.join(facts, ["d", "i"], "left").select(
        F.regexp_replace("d", "^dim_", "").alias("dimension"),
        "natural_key",
        F.col("i").alias("surrogate_id"),
        "is_new",
        F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
    )


def seed_dimensions(spark: SparkSession, wh: Warehouse, stored: dict[str, DataFrame]) -> None:
    """Write given dimension contents as the warehouse's stored dimensions."""
    for spec in EVENT_DIMENSIONS:
        if spec.name in stored:
            overwrite(stored[spec.name].select(*spec.columns), wh.path(spec.name))
