"""Physical plan checks: no Python in the fact path, no single-task steps over
log-sized data, filters at the scan, and upserts that read only touched days."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import functions as F

from starforge import session
from starforge.jobs.common import activity_log, staged_log, stored_dimensions
from starforge.operators.facts import EVENT_ORDER, resolve_event_ids
from starforge.operators.staging import with_receive_date
from starforge.plans import publish


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_lookups_stay_in_the_jvm_and_never_use_one_task(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    staged = with_receive_date(staged_log(spark, folder))
    rows = staged.select(*EVENT_ORDER, "dl_member_id", "event", "dl_study_id", "date", "time", "receive_date")
    resolved = resolve_event_ids(rows, stored_dimensions(spark, folder)).repartitionByRange(8, "receive_date", *EVENT_ORDER)
    plan = _plan(resolved)
    assert "BroadcastHashJoin" in plan
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_filters_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cancels = staged_log(spark, folder, F.col("event") == "study_cancel").select("dl_member_id")
    plan = _plan(cancels)
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,study_cancel)" in plan
    # Only the columns the report needs are read.
    assert "dl_login_method" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert activity_log(spark, folder).count() > cancels.count()


def test_upsert_reads_only_the_touched_days(spark):
    session.prepare(spark)
    root = session.new_work_dir(spark, f"plans-{uuid.uuid4().hex[:6]}")
    schema = (
        "member_id bigint, event_type_id bigint, date_id bigint, time_id bigint, study_id bigint, "
        "event_timestamp timestamp, fact_event_id string"
    )
    stored = [(1, 1, d, 1, 1, dt.datetime(2024, 1, d, 9), f"202401{d:02d}_0001") for d in range(1, 6)]
    publish.create_fact_table(spark, f"{root}/fact")
    publish.load_table(spark.createDataFrame(stored, schema), f"{root}/fact", mode="append")
    batch = spark.createDataFrame([(2, 1, 3, 1, 1, dt.datetime(2024, 1, 3, 9), "20240103_0001")], schema)
    merged = publish.merged_days(spark, f"{root}/fact", batch, [dt.date(2024, 1, 3)])
    plan = re.sub(r"#\d+", "", _plan(merged))
    assert "PartitionFilters: [isnotnull(event_date), (event_date = 2024-01-03)]" in plan
    assert [(r.member_id, r.fact_event_id) for r in merged.collect()] == [(2, "20240103_0001")]
