"""The set of ids kept beside a table. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from starforge import session
from starforge.model import FACT_ORDER_SCHEMA
from starforge.plans import order_star
from starforge.plans.warehouse import Warehouse
from starforge.sources.id_sets import stored_ids, without_ids

EDGES = [None, 0, 1, -1, 7, 8, 32767, 32768, 32769, 65536, -32768, -32769, 2**40, 2**63 - 1, -(2**63)]


def _left(spark, ids, folder):
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    found = without_ids(rows, "id", stored_ids(spark, f"{folder}/table", "id", f"{folder}/ids")).collect()
    return {r.id for r in found}


def _write(spark, ids, folder, mode="append"):
    spark.createDataFrame([(i, "x") for i in ids], "id long, other string").write.mode(mode).parquet(f"{folder}/table")


def test_rows_with_stored_ids_go_whatever_happens_to_the_table(spark):
    folder = session.new_work_dir(spark, "ids")
    rng = random.Random(5)
    every = set(EDGES) | {rng.randint(-100_000, 100_000) for _ in range(3000)}
    shuffled = sorted(every, key=lambda i: hash((i, 3)))
    first, second = shuffled[:800], shuffled[600:1700]
    assert _left(spark, every, folder) == every  # no table yet
    _write(spark, first, folder)
    assert _left(spark, every, folder) == every - set(first)
    _write(spark, second, folder)
    assert _left(spark, every, folder) == every - set(first) - set(second)
    assert _left(spark, every, folder) == every - set(first) - set(second)
    _write(spark, second, folder, mode="overwrite")  # the first ids are free again
    assert _left(spark, every, folder) == every - set(second)
    assert _left(spark, [], folder) == set()


def test_each_edge_is_an_id_of_its_own(spark):
    for stored in (None, 0, 32768, -1):
        folder = session.new_work_dir(spark, "ids")
        _write(spark, [stored], folder)
        assert _left(spark, EDGES, folder) == set(EDGES) - {stored}


def _orders(spark, day, ids):
    rows = [(f"order_log_202404{day:02}_s000.csv", n, i, dt.date(2024, 4, day), "c", "r", "p", "k", 1.0 * day) for n, i in enumerate(ids, 1)]
    columns = "log_file string, line_no long, order_id long, order_date date, customer_name string, region string"
    return spark.createDataFrame(rows, f"{columns}, product_name string, category string, amount double")


def test_a_daily_order_load_reads_only_the_ids_of_new_files(spark):
    wh = Warehouse(session.new_work_dir(spark, "orders"))
    order_star.seed(spark, wh, {}, spark.createDataFrame([(5, None, 1, 1, 9.0)], FACT_ORDER_SCHEMA))
    order_star.load_orders(spark, _orders(spark, 1, [5, 6, 7, None]), wh)
    fact = order_star.load_orders(spark, _orders(spark, 2, [7, 8, None]), wh)
    amounts = {r.order_id: r.amount for r in fact.collect()}
    assert amounts == {5: 9.0, 6: 1.0, 7: 1.0, None: 1.0, 8: 2.0} and fact.count() == 5
    # Every file of the fact is covered by one part of the set only, so none was read twice.
    files = [r.file for r in spark.read.parquet(wh.fact_order_ids).where("file is not null").collect()]
    assert len(files) == len(set(files)) > 1
    orders = _orders(spark, 3, [8, 9])
    kept = without_ids(orders, "order_id", stored_ids(spark, wh.fact_order, "order_id", wh.fact_order_ids))
    assert [r.order_id for r in kept.collect()] == [9]
    read = " ".join(kept.inputFiles())
    assert "/fact_order_ids/" in read and "/fact_order/" not in read
