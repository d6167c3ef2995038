"""Continuous event star maintenance from a stream of landed log lines.

Each micro-batch appends its unseen lines to the landed-lines table. A receive
day is closed once the stream has moved past its end (plus `close_delay`), and
then loaded exactly as the daily batch load does: its new keys get the next
dimension ids in arrival order, and its fact partition is built and replaced.

Lines may land after their day was closed. Because ids follow arrival order, such
a line can move the ids of all keys that came after it. So the load starts again
from the earliest day that gained lines, with the dimensions as they were before
that day; earlier days keep their files. The result does not depend on how the
stream was cut or on the order in which its files landed.

A day is up to date when its fact has as many rows as the day has valid lines.
Nothing else is remembered, and the fact is written last, so the stream can stop
anywhere and resume from its checkpoint without losing or repeating facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge import session
from starforge.functions.timestamps import date_key, time_key
from starforge.model import EVENT_DIMENSIONS, FACT_EVENT_COLUMNS
from starforge.operators.dimensions import numbered_new_keys
from starforge.operators.facts import build_event_fact
from starforge.operators.staging import quarantine_of, with_receive_date
from starforge.plans.warehouse import Warehouse
from starforge.sources.tables import delete_own_folder, overwrite, table_exists
from starforge.streaming.landing import land, landed_lines


def _landed(wh: Warehouse) -> str:
    return wh.path("landed_event_lines")


def _keys(wh: Warehouse) -> str:
    return wh.path("streamed_dimension_keys")


def land_batch(spark: SparkSession, batch: DataFrame, wh: Warehouse) -> dt.datetime | None:
    """Land a micro-batch and renew the quarantine of its days; returns its latest landing time."""
    landing = land(batch, _landed(wh))
    if landing.days:
        rejected = landed_lines(spark, _landed(wh), landing.days).where("not valid")
        overwrite(with_receive_date(quarantine_of(rejected)), wh.path("streamed_quarantine"), partition_by=("receive_date",))
    return landing.latest


def quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(log_file, line_no, raw_timestamp, reason) of landed lines without a valid event time."""
    return spark.read.parquet(wh.path("streamed_quarantine")).drop("receive_date")


def dimensions(spark: SparkSession, wh: Warehouse, before: str | None = None) -> dict[str, DataFrame]:
    """The five dimensions: stored rows and keys the stream added (on days before `before`, if given)."""
    whole = {spec.name: wh.dimension(spark, spec) for spec in EVENT_DIMENSIONS}
    if table_exists(spark, _keys(wh)):
        added = spark.read.parquet(_keys(wh)).where("id is not null")
        if before is not None:
            added = added.where(F.col("receive_date") < before)
        for spec in EVENT_DIMENSIONS:
            rows = added.where(F.col("dimension") == spec.name)
            whole[spec.name] = whole[spec.name].unionByName(
                rows.select(F.col("id").alias(spec.id_col), F.col("key").alias(spec.keys[0]))
            )
    return whole


def _rows_per_day(table: DataFrame) -> dict[str, int]:
    # Counts of whole partitions: no column is read.
    return {str(r[0]): r[1] for r in table.groupBy("receive_date").count().collect()}


def close_days(spark: SparkSession, wh: Warehouse, *, until: dt.datetime | None) -> list[str]:
    """Bring all receive days that ended before `until` (all days if None) up to date; returns the days loaded."""
    if not table_exists(spark, _landed(wh)):
        return []
    valid = landed_lines(spark, _landed(wh)).where("valid")
    # Days are grouped as the table has them; turning them into text takes longer than counting.
    landed = _rows_per_day(spark.read.parquet(_landed(wh)).where(F.col("valid").cast("boolean")))
    loaded = _rows_per_day(spark.read.parquet(wh.fact_event)) if table_exists(spark, wh.fact_event) else {}
    ended = [d for d in sorted(landed) if until is None or dt.datetime.fromisoformat(d) + dt.timedelta(days=1) <= until]
    behind = [d for d in ended if landed[d] != loaded.get(d)]
    if not behind:
        return []
    # Days loaded before stay loaded, also if `until` is earlier this time.
    days = [d for d in landed if d >= behind[0] and (d in ended or d in loaded)]
    _load_days(spark, valid.where(F.col("receive_date").isin(days)), sorted(days), wh)
    return sorted(days)


def _load_days(spark: SparkSession, staged: DataFrame, days: list[str], wh: Warehouse) -> None:
    work = wh.scratch("stream_dimension_ids")
    before = dimensions(spark, wh, before=days[0])
    instant = F.col("event_timestamp")
    keyed = staged.withColumns({"date": date_key(instant), "time": time_key(instant)})
    new = numbered_new_keys(keyed, {spec: before[spec.name] for spec in EVENT_DIMENSIONS}, work_dir=work)
    rows = with_receive_date(new).select("dimension", "id", "key", "receive_date")
    # A row without id for each day makes the write replace the days that add no key any more,
    # those that an interrupted load left behind included.
    marks = spark.createDataFrame([(None, None, None, d) for d in days], "dimension string, id long, key string, receive_date string")
    if table_exists(spark, _keys(wh)):
        stale = spark.read.parquet(_keys(wh)).select(F.col("receive_date").cast("string")).distinct()
        later = [r[0] for r in stale.where(F.col("receive_date") > days[-1]).collect()]  # one row per day
        marks = marks.unionByName(spark.createDataFrame([(None, None, None, d) for d in later], marks.schema))
    overwrite(rows.unionByName(marks), _keys(wh), partition_by=("receive_date",))
    delete_own_folder(spark, work)
    fact = build_event_fact(staged, dimensions(spark, wh), batch_col="receive_date")
    overwrite(fact, wh.fact_event, partition_by=("receive_date",))


def start_ingest(
    source: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    *,
    close_delay: dt.timedelta = dt.timedelta(0),
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the event star from a streaming DataFrame of landed lines."""
    spark = session.prepare(source.sparkSession)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        latest = land_batch(spark, batch, wh)
        if latest is not None:
            close_days(spark, wh, until=latest - close_delay)

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finish(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Close all remaining days at the end of the input; return the fact with receive_date."""
    close_days(spark, wh, until=None)
    fact = spark.read.parquet(wh.fact_event)
    return fact.select(*FACT_EVENT_COLUMNS, F.col("receive_date").cast("string"))
