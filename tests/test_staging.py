"""Staging lines into days that hold lines already. All log lines are made up for this test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from starforge.model import EVENT_LOG_SCHEMA
from starforge.plans import event_star
from starforge.plans.warehouse import Warehouse


def _log(spark, lines):
    received = dt.datetime(2024, 4, 3, tzinfo=dt.timezone.utc)
    rows = [
        {"log_file": f"event_log_202404{day:02}_s000.csv", "line_no": n, "timestamp": "2024-04-01T10:00:00Z", "received_at": received, **values}
        for day, n, values in lines
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_LOG_SCHEMA.fieldNames()) for r in rows], EVENT_LOG_SCHEMA)


def _files(wh, day):
    return {p.name for p in Path(wh.staged_events.removeprefix("file:")).glob(f"receive_date=2024-04-{day:02}/*.parquet")}


def _lines(staged):
    return sorted((r.log_file[14:18], r.line_no, r.event, r.dl_member_id) for r in staged.collect())


def test_only_days_with_news_are_rewritten(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    first = [(1, 1, {"event": "a"}), (1, 2, {"event": "b"}), (2, 1, {"event": "c"}), (2, 1, {"event": "c"})]
    assert len(_lines(event_star.stage(spark, _log(spark, first), wh))) == 3
    before = {day: _files(wh, day) for day in (1, 2)}
    assert all(before.values())

    assert len(_lines(event_star.stage(spark, _log(spark, first), wh))) == 3
    assert {day: _files(wh, day) for day in (1, 2)} == before

    # The text of line 1 moves to another column, and day 2 is sent again as it was.
    news = _log(spark, [(1, 1, {"dl_member_id": "a"}), (1, 3, {"event": "d"}), (2, 1, {"event": "c"})])
    sent = [("0401", 1, None, "a"), ("0401", 3, "d", None), ("0402", 1, "c", None)]
    assert _lines(event_star.stage(spark, news, wh)) == sent
    assert _lines(event_star.stage(spark, news, wh, whole_days=True)) == sorted([*sent, ("0401", 2, "b", None)])
    assert _files(wh, 1) != before[1] and _files(wh, 2) == before[2]


def test_days_that_only_gain_lines_keep_their_files(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    event_star.stage(spark, _log(spark, [(1, 1, {"event": "a"}), (2, 1, {"event": "b"})]), wh)
    before = {day: _files(wh, day) for day in (1, 2)}
    late = _log(spark, [(1, 2, {"event": "c"}), (1, 2, {"event": "c"})])
    assert _lines(event_star.stage(spark, late, wh, whole_days=True)) == [("0401", 1, "a", None), ("0401", 2, "c", None)]
    assert before[1] < _files(wh, 1) and before[2] == _files(wh, 2)
