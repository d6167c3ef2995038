"""Event star jobs over a folder of input tables.

Each job takes a session and the folder holding activity_log and the stored
dimensions, runs the load into a fresh warehouse folder below the checkpoint
root, and returns the resulting table as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import (
    DIM_DATE,
    DIM_EVENT_TYPE,
    DIM_MEMBER,
    DIM_STUDY,
    DIM_TIME,
    EVENT_DIMENSIONS,
    DimensionSpec,
)
from starforge.operators import staging
from starforge.operators.facts import EVENT_ORDER
from starforge.operators.time_order import number_by_time
from starforge.plans import event_star
from starforge.sources.logs import read_event_log_files
from starforge.sources.tables import written
from starforge.jobs.common import activity_log, new_warehouse, stored_dimensions

STAGED_COLUMNS = (
    "log_file",
    "line_no",
    "dl_attendee_id",
    "dl_cancel_reason",
    "dl_login_method",
    "dl_matched_with",
    "dl_matching_type",
    "dl_member_id",
    "dl_study_id",
    "event",
    "timestamp",
    "received_at",
    "event_timestamp",
    "date",
    "time",
)


def stage_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw event log into the warehouse; valid lines with UTC date and time keys."""
    wh = new_warehouse(spark, "stage")
    staged = event_star.stage(spark, activity_log(spark, tables_dir), wh)
    return staged.select(*STAGED_COLUMNS)


def stage_event_log_files(spark: SparkSession, folder: str, days: Iterable[str] | None = None) -> DataFrame:
    """Stage the daily CSV logs of a folder, for all receive days or those given (YYYYMMDD)."""
    wh = new_warehouse(spark, "stage")
    # Staging reads its lines several times, so the files are parsed once before.
    lines = written(read_event_log_files(spark, folder, days), "event-log")
    return event_star.stage(spark, lines, wh).select(*STAGED_COLUMNS)


def invalid_timestamp_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines staging rejects, with their raw time and 'missing' or 'unparseable'."""
    wh = new_warehouse(spark, "quarantine")
    event_star.stage(spark, activity_log(spark, tables_dir), wh)
    return staging.read_quarantine(spark, wh.quarantine)


def _dimension_update(spark: SparkSession, tables_dir: str, spec: DimensionSpec) -> DataFrame:
    wh = new_warehouse(spark, spec.name)
    event_star.seed_dimensions(spark, wh, stored_dimensions(spark, tables_dir))
    staged = event_star.stage(spark, activity_log(spark, tables_dir), wh)
    return event_star.grow_dimension(spark, staged, wh, spec)


def dim_member_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member dimension grown with the log's unseen member keys."""
    return _dimension_update(spark, tables_dir, DIM_MEMBER)


def dim_event_type_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type dimension grown with the log's unseen event names."""
    return _dimension_update(spark, tables_dir, DIM_EVENT_TYPE)


def dim_study_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study dimension grown with the log's unseen study keys; NULL is 'no study'."""
    return _dimension_update(spark, tables_dir, DIM_STUDY)


def dim_date_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension grown with the log's unseen UTC event dates."""
    return _dimension_update(spark, tables_dir, DIM_DATE)


def dim_time_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day dimension grown with the log's unseen UTC times."""
    return _dimension_update(spark, tables_dir, DIM_TIME)


def fact_event_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log as one fact batch against the grown stored dimensions."""
    wh = new_warehouse(spark, "fact_event")
    event_star.seed_dimensions(spark, wh, stored_dimensions(spark, tables_dir))
    return event_star.load_batch(spark, activity_log(spark, tables_dir), wh)


def event_star_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the event star into an empty warehouse."""
    wh = new_warehouse(spark, "event_star")
    return event_star.initial_load(spark, activity_log(spark, tables_dir), wh)


def event_star_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All receive days at once, equal to one daily load per receive day in order."""
    wh = new_warehouse(spark, "backfill")
    event_star.seed_dimensions(spark, wh, stored_dimensions(spark, tables_dir))
    return event_star.load_receive_days(spark, activity_log(spark, tables_dir), wh)


def event_star_parallel_loads(spark: SparkSession, tables_dir: str, logs: list[DataFrame]) -> DataFrame:
    """Load several logs of different receive days at the same time, as a scheduler's catch-up runs do.

    Returns every key of the five dimensions with its id, whether a load added it, and its facts.
    """
    wh = new_warehouse(spark, "parallel_loads")
    before = stored_dimensions(spark, tables_dir)
    event_star.seed_dimensions(spark, wh, before)
    fact = event_star.load_side_by_side(spark, logs, wh)
    after = {spec.name: wh.dimension(spark, spec) for spec in EVENT_DIMENSIONS}
    return event_star.dimension_usage(fact, before, after)


def event_star_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every receive day, stop once after the dimension writes, and load again.

    The stored fact and dimensions after the repeated runs equal those of a
    single run; a mismatch in the dimensions raises.
    """
    wh = new_warehouse(spark, "replay")
    event_star.seed_dimensions(spark, wh, stored_dimensions(spark, tables_dir))
    log = activity_log(spark, tables_dir)
    event_star.load_receive_days(spark, log, wh)
    dims_before = {name: df.collect() for name, df in _dimension_counts(spark, wh).items()}
    # A run that stops after writing the dimensions, before the fact.
    staged = event_star.stage(spark, log, wh)
    event_star.grow_dimensions(spark, staged, wh)
    result = event_star.load_receive_days(spark, log, wh)
    dims_after = {name: df.collect() for name, df in _dimension_counts(spark, wh).items()}
    if dims_before != dims_after:
        raise RuntimeError("replaying the same receive days changed a dimension")
    return result


def _dimension_counts(spark: SparkSession, wh) -> dict[str, DataFrame]:
    # Row count and id checksum of each dimension: equal before and after a replay.
    out = {}
    for spec in (DIM_MEMBER, DIM_EVENT_TYPE, DIM_STUDY, DIM_DATE, DIM_TIME):
        dim = spark.read.parquet(wh.path(spec.name))
        out[spec.name] = dim.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*spec.columns).cast("decimal(38,0)")).alias("checksum"),
        )
    return out


def event_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every staged event in (instant, log_file, line_no) order."""
    staged = staging.stage_events(activity_log(spark, tables_dir)).select(*EVENT_ORDER)
    positions = number_by_time(staged, "position")
    return positions.select("log_file", "line_no", "event_timestamp", "position")

