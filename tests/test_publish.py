"""Publishing edge cases on small made-up tables and files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from starforge import session
from starforge.model import DIM_MEMBER, DIMENSION_REGISTRY, FACT_ORDER_COLUMNS
from starforge.operators.checks import publish_if_valid
from starforge.plans import publish
from starforge.plans.publish import _read_dimension_file
from starforge.sources.logs import read_event_log_files, read_order_log_files


def _root(spark):
    session.prepare(spark)
    return session.new_work_dir(spark, f"publish-{uuid.uuid4().hex[:6]}")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_validated_publish_statuses(spark):
    root = _root(spark)
    cols = "order_id bigint, order_date date, customer_id bigint, product_id bigint, amount double"
    spark.createDataFrame([(1, dt.date(2024, 1, 1), 1, 1, 9.5)], cols).write.parquet(f"{root}/good")
    spark.createDataFrame([], cols).write.parquet(f"{root}/empty")
    spark.createDataFrame([(1, dt.date(2024, 1, 1), 1)], "order_id bigint, order_date date, customer_id bigint").write.parquet(
        f"{root}/narrow"
    )
    spark.createDataFrame([(1, dt.date(2024, 1, 1), 1, 1, 9.5, "x")], cols + ", note string").write.parquet(f"{root}/wide")
    os.makedirs(_local(f"{root}/broken"))
    with open(_local(f"{root}/broken/part-0.parquet"), "w") as f:
        f.write("made-up bytes that are not Parquet")
    got = {
        name: publish_if_valid(spark, f"{root}/{name}", f"{root}/published_{name}", FACT_ORDER_COLUMNS)
        for name in ("good", "missing", "empty", "narrow", "wide", "broken")
    }
    assert got == {
        "good": "saved",
        "missing": "missing",
        "empty": "empty",
        "narrow": "bad_columns",
        "wide": "saved",
        "broken": "failed",
    }


def test_dimension_file_keys_stay_as_written(spark):
    root = _root(spark)
    path = _local(f"{root}/dim_member.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        # Made-up keys that type inference would change, and an id saved as 3.0.
        f.write("member_id,dl_member_id\n1,NA\n2,007\n3.0, user_3\n4,\n")
    rows = sorted((r.member_id, r.dl_member_id) for r in _read_dimension_file(spark, path, DIM_MEMBER).collect())
    assert rows == [(1, "NA"), (2, "007"), (3, " user_3"), (4, None)]


def test_creating_the_fact_table_again_keeps_its_rows(spark):
    root = _root(spark)
    path = f"{root}/fact_event"
    publish.create_fact_table(spark, path)
    batch = spark.createDataFrame(
        [(1, 1, 1, 1, 1, dt.datetime(2024, 1, 1, 9, 30), "20240101_0001")],
        "member_id bigint, event_type_id bigint, date_id bigint, time_id bigint, study_id bigint, "
        "event_timestamp timestamp, fact_event_id string",
    )
    assert publish.load_table(batch, path, mode="append") == 1
    publish.create_fact_table(spark, path)
    stored = publish.read_fact(spark, path).collect()
    assert len(stored) == 1 and stored[0].event_date == dt.date(2024, 1, 1)


def test_order_log_of_one_day(spark):
    root = _local(_root(spark))
    os.makedirs(root)
    # Made-up order lines in two daily files with different column orders.
    with open(f"{root}/order_log_20240101_s000.csv", "w", encoding="utf-8") as f:
        f.write("order_id,order_date,customer_name,region,product_name,category,amount\n")
        f.write("100,2024-01-01,Kim,Seoul,Pen,Office,99.0\n101,2024-01-01,Kim, Busan,Pen,Gift,\n")
    with open(f"{root}/order_log_20240102_s000.csv", "w", encoding="utf-8") as f:
        f.write("amount,category,customer_name,order_date,order_id,product_name,region\n")
        f.write("5.0,Office,Lee,2024-01-02,102,Ink,Busan\n")
    day1 = sorted((r.line_no, r.order_id, r.region, r.amount) for r in read_order_log_files(spark, root, ["2024-01-01"]).collect())
    assert day1 == [(1, 100, "Seoul", 99.0), (2, 101, " Busan", None)]
    day2 = read_order_log_files(spark, root, ["20240102"]).collect()
    assert [(r.order_id, r.customer_name, r.amount, r.log_file) for r in day2] == [
        (102, "Lee", 5.0, "order_log_20240102_s000.csv")
    ]
    assert read_order_log_files(spark, root).count() == 3
    assert read_order_log_files(spark, root, ["20240103"]).count() == 0


def test_large_log_files_are_split_where_fields_hold_no_line_breaks(spark):
    root = _local(_root(spark))
    os.makedirs(root)
    # Made-up log lines.
    with open(f"{root}/event_log_20240101_s000.csv", "w", encoding="utf-8") as f:
        f.write("dl_member_id,event,timestamp\n")
        f.writelines(f"user_{i},member_login,2024-01-01T00:00:00Z\n" for i in range(1, 5001))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "20000")
    try:
        lines = read_event_log_files(spark, root, line_breaks=False).select("line_no", "dl_member_id", "log_file").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.line_no, r.dl_member_id) for r in lines) == [(i, f"user_{i}") for i in range(1, 5001)]
    assert {r.log_file for r in lines} == {"event_log_20240101_s000.csv"}


def test_a_dimension_file_may_not_reuse_an_id(spark, tmp_path):
    folder, table = tmp_path / "files", str(tmp_path / "event_type")
    folder.mkdir()
    spark.createDataFrame([(1, "a"), (2, "b")], "event_type_id long, event string").write.parquet(table)
    (folder / "event_type.csv").write_text("event_type_id,event\n1,a\n2,c\n")
    name = next(n for n, spec in DIMENSION_REGISTRY.items() if spec.id_col == "event_type_id")
    (folder / "event_type.csv").rename(folder / f"{name}.csv")
    with pytest.raises(ValueError, match="already belong"):
        publish.publish_dimension_folder(spark, str(folder), {name: table}, str(tmp_path / "work"))
    assert spark.read.parquet(table).count() == 2
