"""Streams give the batch results, whatever the order in which files land."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from starforge import session
from starforge.jobs import event_star_sql, reports_sql
from starforge.jobs.common import stored_dimensions, table
from starforge.model import EVENT_LOG_SCHEMA
from starforge.plans import event_star
from starforge.plans.warehouse import Warehouse
from starforge.streaming import aggregates, ingest
from starforge.streaming.landing import land, landed_lines

from .compare import same_rows
from .conftest import duck_over
from .test_worked_examples import DAY1, DAY2, EXPECTED_DAILY, _facts, _log


@pytest.fixture
def root(spark):
    session.prepare(spark)
    return session.new_work_dir(spark, f"stream-{uuid.uuid4().hex[:6]}")


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _run_shuffled(spark, folder, root, start):
    """Land the log in four files whose lines are picked by hash, and restart the stream after two."""
    log = table(spark, folder, "activity_log").select(*EVENT_LOG_SCHEMA.fieldNames())
    part = F.pmod(F.xxhash64("log_file", "line_no"), F.lit(4))
    for half in ((2, 0), (3, 1)):
        for i in half:
            log.where(part == i).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        files = spark.readStream.schema(EVENT_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
        start(files.parquet(f"{root}/landing")).awaitTermination()


def _assert_matches(got, folder, sql):
    ok, why = same_rows(got.toPandas(), duck_over(folder).execute(sql).fetchdf())
    assert ok, why


def test_replayed_batches_and_late_closing_give_the_daily_facts(spark, root):
    wh = Warehouse(root)
    first, second = _log(spark, DAY1), _log(spark, DAY2 + DAY1[:2])
    ingest.land_batch(spark, first, wh)
    ingest.land_batch(spark, first, wh)  # the same micro-batch again, as after a restart
    assert ingest.close_days(spark, wh, until=dt.datetime(2024, 1, 1, 23, 0)) == []
    ingest.land_batch(spark, second, wh)  # day two plus two lines landing again
    assert ingest.close_days(spark, wh, until=dt.datetime(2024, 1, 2, 1, 0)) == ["2024-01-01"]
    fact = ingest.finish(spark, wh)
    assert _facts(fact) == sorted(EXPECTED_DAILY)
    assert ingest.finish(spark, wh).count() == len(EXPECTED_DAILY)


def test_lines_of_a_loaded_day_correct_the_ids_that_follow(spark, root):
    wh = Warehouse(root)
    ingest.land_batch(spark, _log(spark, DAY1[1:4] + DAY2), wh)
    ingest.close_days(spark, wh, until=None)
    # A made-up line without a valid time, and two lines of a day that is loaded already.
    invalid = ("event_log_20240101_s000.csv", 9, *DAY1[0][2:10], "N/A")
    ingest.land_batch(spark, _log(spark, [DAY1[0], DAY1[4], invalid]), wh)
    assert ingest.close_days(spark, wh, until=dt.datetime(2024, 1, 2)) == ["2024-01-01", "2024-01-02"]
    assert _facts(ingest.finish(spark, wh)) == sorted(EXPECTED_DAILY)
    assert [(r.line_no, r.reason) for r in ingest.quarantine(spark, wh).collect()] == [(9, "unparseable")]


def test_ingest_of_shuffled_files_equals_the_daily_loads(spark, folder, root):
    wh = Warehouse(f"{root}/warehouse")
    event_star.seed_dimensions(spark, wh, stored_dimensions(spark, folder))
    _run_shuffled(spark, folder, root, lambda lines: ingest.start_ingest(lines, wh, f"{root}/checkpoint"))
    _assert_matches(ingest.finish(spark, wh), folder, event_star_sql.EVENT_STAR_BACKFILL_SQL)


def test_hourly_counts_of_shuffled_files(spark, folder, root):
    _run_shuffled(spark, folder, root, lambda lines: aggregates.start_hourly_counts(lines, f"{root}/report"))
    _assert_matches(aggregates.hourly_counts(spark, f"{root}/report"), folder, reports_sql.STREAMING_EVENT_COUNTS_WATERMARK_SQL)


def test_new_members_of_shuffled_files(spark, folder, root):
    _run_shuffled(spark, folder, root, lambda lines: aggregates.start_new_members(lines, f"{root}/report"))
    found = aggregates.new_members_per_day(spark, f"{root}/report", table(spark, folder, "member_dim"))
    _assert_matches(found, folder, reports_sql.STREAMING_NEW_MEMBERS_SQL)


def test_landing_again_appends_only_unseen_lines_as_they_came(spark, root):
    land(_log(spark, DAY1[:2]), f"{root}/lines")
    assert land(_log(spark, DAY1[:3] + DAY1[2:3]), f"{root}/lines").days == ["2024-01-01"]
    landed = landed_lines(spark, f"{root}/lines")
    assert sorted(r.line_no for r in landed.collect()) == sorted(r[1] for r in DAY1[:3])
    # Texts that follow from the event time are not stored with every line.
    assert not {"date", "time"} & set(landed.columns)
