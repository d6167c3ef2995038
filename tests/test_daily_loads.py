"""Loads into a warehouse that already holds data. The log lines are made up for these tests."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from starforge import session
from starforge.model import EVENT_LOG_SCHEMA
from starforge.operators.staging import read_quarantine
from starforge.plans import event_star
from starforge.plans.exports import export_daily_logs
from starforge.plans.warehouse import Warehouse
from starforge.streaming import ingest


def _log(spark, *lines):
    """Lines given as (day, collector, line number, time of day or a broken time)."""
    rows = []
    for day, collector, line, time in lines:
        row = dict.fromkeys(f.name for f in EVENT_LOG_SCHEMA.fields)
        row |= {"log_file": f"event_log_202404{day:02}_{collector}.csv", "line_no": line, "event": "member_login", "dl_member_id": f"m{line}"}
        rows.append(row | {"timestamp": f"2024-04-{day:02}T{time}Z"})
    return spark.createDataFrame([tuple(r[f.name] for f in EVENT_LOG_SCHEMA.fields) for r in rows], EVENT_LOG_SCHEMA)


def _warehouse(spark):
    return Warehouse(session.new_work_dir(spark, "daily-loads"))


def test_late_lines_join_their_day_and_leave_other_days_alone(spark):
    wh = _warehouse(spark)
    event_star.load_receive_days(spark, _log(spark, (1, "s000", 1, "10:00:00"), (1, "s000", 2, "12:00:00")), wh)
    event_star.load_receive_days(spark, _log(spark, (2, "s000", 1, "09:00:00")), wh)
    second_day = glob.glob(f"{wh.fact_event.removeprefix('file:')}/receive_date=2024-04-02/*.parquet")
    fact = event_star.load_receive_days(spark, _log(spark, (1, "s001", 1, "11:00:00")), wh)
    ids = sorted(r.fact_event_id for r in fact.collect())
    assert ids == ["20240401_0001", "20240401_0002", "20240401_0003", "20240402_0001"]
    assert second_day and all(map(os.path.exists, second_day))


def test_a_batch_returns_only_its_own_facts(spark):
    wh = _warehouse(spark)
    event_star.load_batch(spark, _log(spark, (1, "s000", 1, "10:00:00"), (1, "s000", 2, "12:00:00")), wh)
    second = event_star.load_batch(spark, _log(spark, (1, "s001", 1, "08:00:00"), (2, "s000", 1, "08:00:00")), wh)
    assert sorted(r.fact_event_id for r in second.collect()) == ["20240401_0001", "20240402_0002"]


def test_a_corrected_line_leaves_the_quarantine(spark):
    wh = _warehouse(spark)
    event_star.load_receive_days(spark, _log(spark, (1, "s000", 1, "10:00:00"), (1, "s000", 2, "99:00:00")), wh)
    assert read_quarantine(spark, wh.quarantine).count() == 1
    fact = event_star.load_receive_days(spark, _log(spark, (1, "s000", 2, "11:00:00")), wh)
    assert fact.count() == 2 and read_quarantine(spark, wh.quarantine).count() == 0


def test_undated_files_keep_their_lines(spark):
    wh = _warehouse(spark)
    undated = lambda line: _log(spark, (1, "s000", line, "10:00:00")).withColumn("log_file", F.lit("legacy.csv"))
    event_star.load_receive_days(spark, undated(1).union(undated(2)), wh)
    event_star.load_receive_days(spark, _log(spark, (2, "s000", 1, "09:00:00")), wh)
    fact = event_star.load_receive_days(spark, undated(3), wh)
    assert sorted(r.fact_event_id for r in fact.collect()) == [f"2024040{i}" for i in ("1_0001", "1_0002", "1_0003", "2_0001")]
    assert spark.read.parquet(wh.staged_events).count() == 4


def test_a_load_renews_the_quarantine_of_its_own_days_only(spark):
    wh = _warehouse(spark)
    for day in (1, 2):
        event_star.load_receive_days(spark, _log(spark, (day, "s000", 1, "99:00:00"), (day, "s000", 2, "10:00:00")), wh)
    first = glob.glob(f"{wh.quarantine.removeprefix('file:')}/receive_date=2024-04-01/*.parquet")
    event_star.load_receive_days(spark, _log(spark, (2, "s001", 1, "98:00:00")), wh)
    assert first and all(map(os.path.exists, first))
    assert sorted(r.log_file[10:23] for r in read_quarantine(spark, wh.quarantine).collect()) == ["20240401_s000", "20240402_s000", "20240402_s001"]


def test_streams_set_undated_lines_aside(spark):
    wh = _warehouse(spark)
    batch = _log(spark, (1, "s000", 1, "10:00:00")).union(_log(spark, (1, "s000", 2, "10:00:00")).withColumn("log_file", F.lit("legacy.csv")))
    ingest.land_batch(spark, batch, wh)
    assert ingest.finish(spark, wh).count() == 1
    assert [(r.log_file, r.reason) for r in ingest.quarantine(spark, wh).collect()] == [("legacy.csv", "undated file")]


def test_exporting_a_day_again_leaves_the_second_version(spark):
    wh = _warehouse(spark)
    out = wh.path("exports")
    for hour in ("10", "11"):
        staged = event_star.stage(spark, _log(spark, (1, "s000", 1, f"{hour}:00:00")), _warehouse(spark))
        export_daily_logs(spark, staged, out)
    text = spark.read.text(f"{out}/event_log_20240401.csv").collect()
    assert sum("2024-04-01T" in r.value for r in text) == 1 and any("T11:00:00Z" in r.value for r in text)
