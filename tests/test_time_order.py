"""Positions in time order, with minutes that are divided. The rows are made up for this test."""

from __future__ import annotations

import random

import pytest

from starforge import session
from starforge.operators.time_order import number_by_time


@pytest.mark.parametrize("crowded_rows", [1_000_000, 3])
@pytest.mark.parametrize("batch_col", [None, "batch"])
def test_positions_equal_a_global_sort(spark, crowded_rows, batch_col):
    session.prepare(spark)
    rng = random.Random(3)
    micros = [60_000_000 * rng.randrange(4) + rng.choice([0, 1, 1000, 1001, 5_000_000]) for _ in range(120)]
    rows = [(m, f"f{i % 3}", 70_000 * i, rng.choice(["a", None])) for i, m in enumerate(micros)]
    frame = spark.createDataFrame(rows, "micros long, log_file string, line_no long, batch string")
    events = frame.selectExpr("timestamp_micros(micros) AS event_timestamp", "*").repartition(5)
    got = {(r.micros, r.log_file, r.line_no): r.n for r in number_by_time(events, "n", batch_col=batch_col, crowded_rows=crowded_rows).collect()}
    want = {}
    for batch in {r[3] for r in rows} if batch_col else {""}:
        inside = sorted(r[:3] for r in rows if not batch_col or r[3] == batch)
        want |= {key: i + 1 for i, key in enumerate(inside)}
    assert got == want
    assert number_by_time(events.limit(0), "n").count() == 0
