"""Small hand-built logs with known event and order stars.

All member, study and order values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from starforge import session
from starforge.operators.staging import read_quarantine
from starforge.model import EVENT_LOG_SCHEMA, FACT_EVENT_COLUMNS, ORDER_LOG_SCHEMA
from starforge.operators.checks import CheckFailed
from starforge.plans import event_star, order_star, publish
from starforge.plans.warehouse import Warehouse

FIELDS = [f.name for f in EVENT_LOG_SCHEMA.fields]

# (file, line, attendee, cancel reason, login, matched with, matching type, member, study, event, time)
DAY1 = [
    ("event_log_20240101_s000.csv", 1, None, None, "email", None, None, "user_7", None, "member_login", "2024-01-01T09:30:00Z"),
    ("event_log_20240101_s000.csv", 2, None, None, None, "user_7", "AUTO", "user_2", "study_40", "study_matching", "2024-01-01T08:15:00Z"),
    ("event_log_20240101_s000.csv", 3, None, "일정 충돌", None, None, None, "user_7", "study_5", "study_cancel", "2024-01-01T23:59:00Z"),
    ("event_log_20240101_s000.csv", 4, None, None, None, None, None, "user_10", None, "member_join", "2024-01-01T00:00:00Z"),
    ("event_log_20240101_s000.csv", 5, "user_2", None, None, None, None, "user_2", "study_40", "study_complete", "2024-01-01T12:00:00Z"),
]
DAY2 = [
    ("event_log_20240102_s000.csv", 1, None, None, None, None, None, "user_7", None, "member_logout", "2024-01-02T09:30:00Z"),
    ("event_log_20240102_s000.csv", 2, "user_3", None, None, None, None, "user_3", "study_6", "study_complete", "2024-01-02T07:00:00Z"),
    ("event_log_20240102_s000.csv", 3, None, None, None, None, None, "user_10", None, "member_delete", "2024-01-02T18:45:00Z"),
]

EXPECTED_DAILY = [
    (3, 4, 1, 4, 1, "2024-01-01 00:00:00", "20240101_0001"),
    (2, 2, 1, 2, 2, "2024-01-01 08:15:00", "20240101_0002"),
    (1, 1, 1, 1, 1, "2024-01-01 09:30:00", "20240101_0003"),
    (2, 5, 1, 5, 2, "2024-01-01 12:00:00", "20240101_0004"),
    (1, 3, 1, 3, 3, "2024-01-01 23:59:00", "20240101_0005"),
    (4, 5, 2, 6, 4, "2024-01-02 07:00:00", "20240102_0001"),
    (1, 6, 2, 1, 1, "2024-01-02 09:30:00", "20240102_0002"),
    (3, 7, 2, 7, 1, "2024-01-02 18:45:00", "20240102_0003"),
]


def _log(spark, rows):
    received = dt.datetime(2024, 1, 3)
    return spark.createDataFrame([r[:11] + (received,) for r in rows], EVENT_LOG_SCHEMA)


def _facts(df):
    return sorted(
        (r.member_id, r.event_type_id, r.date_id, r.time_id, r.study_id, r.event_timestamp.strftime("%Y-%m-%d %H:%M:%S"), r.fact_event_id)
        for r in df.select(*FACT_EVENT_COLUMNS).collect()
    )


def _dim(spark, wh, name, id_col, key):
    return sorted((r[id_col], r[key]) for r in spark.read.parquet(wh.path(name)).collect())


@pytest.fixture
def wh(spark):
    session.prepare(spark)
    return Warehouse(session.new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def test_two_daily_batches(spark, wh):
    event_star.load_receive_days(spark, _log(spark, DAY1), wh)
    fact = event_star.load_receive_days(spark, _log(spark, DAY2), wh)
    assert _facts(fact) == sorted(EXPECTED_DAILY)
    assert _dim(spark, wh, "dim_member", "member_id", "dl_member_id") == [
        (1, "user_7"), (2, "user_2"), (3, "user_10"), (4, "user_3")
    ]
    assert _dim(spark, wh, "dim_study", "study_id", "dl_study_id") == [
        (1, None), (2, "study_40"), (3, "study_5"), (4, "study_6")
    ]
    assert _dim(spark, wh, "dim_time", "time_id", "time")[-2:] == [(6, "07:00:00"), (7, "18:45:00")]


def test_backfill_equals_daily_runs(spark, wh):
    fact = event_star.load_receive_days(spark, _log(spark, DAY1 + DAY2), wh)
    assert _facts(fact) == sorted(EXPECTED_DAILY)


def test_replay_adds_nothing(spark, wh):
    log = _log(spark, DAY1 + DAY2)
    event_star.load_receive_days(spark, log, wh)
    again = event_star.load_receive_days(spark, log, wh)
    assert _facts(again) == sorted(EXPECTED_DAILY)
    assert spark.read.parquet(wh.path("dim_study")).count() == 4


def test_single_batch_counter_runs_across_midnight(spark, wh):
    fact = event_star.initial_load(spark, _log(spark, DAY1 + DAY2), wh)
    ids = sorted(r.fact_event_id for r in fact.collect())
    assert ids[-3:] == ["20240102_0006", "20240102_0007", "20240102_0008"]


def test_offsets_and_fractions(spark, wh):
    rows = [
        ("event_log_20240101_s000.csv", 1, None, None, None, None, None, "user_1", None, "member_login", "2024-01-01T01:00:00+09:00"),
        ("event_log_20240101_s000.csv", 2, None, None, None, None, None, "user_1", None, "member_login", "2024-01-01T09:30:00.25Z"),
        # Invalid times made up for the test: never staged.
        ("event_log_20240101_s000.csv", 3, None, None, None, None, None, "user_1", None, "member_login", "2024-04-31T10:00:00Z"),
        ("event_log_20240101_s000.csv", 4, None, None, None, None, None, "user_1", None, "member_login", None),
    ]
    staged = event_star.stage(spark, _log(spark, rows), wh)
    got = sorted((r.date, r.time) for r in staged.collect())
    assert got == [("2023-12-31", "16:00:00"), ("2024-01-01", "09:30:00.250000")]
    reasons = sorted((r.line_no, r.reason) for r in read_quarantine(spark, wh.quarantine).collect())
    assert reasons == [(3, "unparseable"), (4, "missing")]


def test_counter_is_never_truncated(spark, wh):
    base = dt.datetime(2024, 1, 1)
    rows = [
        ("event_log_20240101_s000.csv", i, None, None, None, None, None, "user_1", None, "member_login",
         (base + dt.timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%SZ"))
        for i in range(1, 10_002)
    ]
    fact = event_star.initial_load(spark, _log(spark, rows), wh)
    ids = [r.fact_event_id for r in fact.collect()]
    assert len(set(ids)) == 10_001
    assert "20240101_10001" in ids and "20240101_0001" in ids


def test_upsert_updates_matches_and_inserts_the_rest(spark, wh):
    fact = event_star.load_receive_days(spark, _log(spark, DAY1 + DAY2), wh)
    publish.create_fact_table(spark, wh.fact_event + "_published")
    assert publish.load_table(fact, wh.fact_event + "_published", mode="append") == 8
    batch = spark.createDataFrame(
        [
            (4, 2, 1, 2, 3, dt.datetime(2024, 1, 1, 8, 15), "20240101_0002"),
            (1, 6, 1, 7, 1, dt.datetime(2024, 1, 1, 18, 45), "20240101_0005"),
        ],
        "member_id bigint, event_type_id bigint, date_id bigint, time_id bigint, study_id bigint, "
        "event_timestamp timestamp, fact_event_id string",
    )
    publish.merge_into_fact(spark, wh.fact_event + "_published", batch, wh.scratch("m"))
    merged = publish.read_fact(spark, wh.fact_event + "_published")
    assert merged.count() == 9
    assert merged.where(F.col("fact_event_id") == "20240101_0005").count() == 2
    updated = merged.where(F.col("fact_event_id") == "20240101_0002").collect()
    assert [(r.member_id, r.study_id) for r in updated] == [(4, 3)]

    repeated = batch.unionByName(batch.limit(1))
    with pytest.raises(CheckFailed):
        publish.merge_into_fact(spark, wh.fact_event + "_published", repeated, wh.scratch("m2"))
    assert publish.read_fact(spark, wh.fact_event + "_published").count() == 9


def test_order_star_first_row_wins(spark, wh):
    spark.createDataFrame([(1, "Kim", "Seoul"), (5, "Lee", "Busan")], "customer_id bigint, customer_name string, region string").write.parquet(wh.path("dim_customer"))
    spark.createDataFrame([(1, "Pen", "Office")], "product_id bigint, product_name string, category string").write.parquet(wh.path("dim_product"))
    spark.createDataFrame(
        [(100, dt.date(2023, 12, 31), 1, 1, 10.0)],
        "order_id bigint, order_date date, customer_id bigint, product_id bigint, amount double",
    ).write.parquet(wh.fact_order)
    day = dt.date(2024, 1, 1)
    lines = [
        (100, day, "Kim", "Seoul", "Pen", "Office", 99.0),
        (101, day, "Kim", "Busan", "Pen", "Gift", 20.0),
        (101, day, "Kim", "Busan", "Pen", "Gift", 20.0),
        (102, day, "Lee", "Busan", "Mug", "Kitchen", 30.0),
        (102, day, "Lee", "Busan", "Ink", "Office", 5.0),
        (103, day, "Cho", None, "Pen", "Office", 7.5),
    ]
    log = spark.createDataFrame(
        [("order_log_20240101_s000.csv", i + 1, *row) for i, row in enumerate(lines)], ORDER_LOG_SCHEMA
    )
    fact = order_star.load_orders(spark, log, wh)
    got = sorted((r.order_id, str(r.order_date), r.customer_id, r.product_id, r.amount) for r in fact.collect())
    assert got == [
        (100, "2023-12-31", 1, 1, 10.0),
        (101, "2024-01-01", 6, 2, 20.0),
        (102, "2024-01-01", 5, 3, 30.0),
        (103, "2024-01-01", 7, 1, 7.5),
    ]
    customers = sorted((r.customer_id, r.customer_name, r.region) for r in spark.read.parquet(wh.path("dim_customer")).collect())
    assert customers[-2:] == [(6, "Kim", "Busan"), (7, "Cho", None)]
    products = sorted((r.product_id, r.product_name) for r in spark.read.parquet(wh.path("dim_product")).collect())
    assert products == [(1, "Pen"), (2, "Pen"), (3, "Mug"), (4, "Ink")]
