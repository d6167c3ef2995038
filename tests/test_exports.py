"""Daily CSV export round trips on made-up rows with Korean and long text."""

from __future__ import annotations

import uuid

from starforge import session
from starforge.operators.staging import stage_events
from starforge.plans.exports import export_daily_logs, read_daily_log
from starforge.sources.logs import list_files, read_csv_logs

from .test_worked_examples import _log

LONG = "일정이 갑자기 바뀌어서, \"정말\" 죄송합니다\n다음에 다시 " * 200


def test_export_round_trip(spark):
    session.prepare(spark)
    rows = [
        ("event_log_20240101_s000.csv", 1, None, LONG, None, None, None, " user_1", "study_1", "study_cancel", "2024-01-01T10:00:00Z"),
        ("event_log_20240101_s000.csv", 2, None, "시간 변경 ", None, None, None, "user_2", "study_2", "study_cancel", "2024-01-01T11:00:00Z"),
        ("event_log_20240102_s000.csv", 1, None, None, "kakao", None, None, "USER_1", None, "member_login", "2024-01-02T09:00:00+09:00"),
    ]
    staged = stage_events(_log(spark, rows))
    out = session.new_work_dir(spark, f"export-{uuid.uuid4().hex[:6]}")
    summary = {r.event_day: (r.rows, r.columns) for r in export_daily_logs(spark, staged, out).collect()}
    assert summary == {
        "20240101": (2, "dl_cancel_reason,dl_member_id,dl_study_id,event,timestamp"),
        "20240102": (1, "dl_login_method,dl_member_id,event,timestamp"),
    }
    back = read_daily_log(spark, f"{out}/event_log_20240101.csv").collect()
    assert sorted(r.dl_cancel_reason for r in back) == sorted([LONG, "시간 변경 "])
    assert sorted(r.dl_member_id for r in back) == [" user_1", "user_2"]
    # The files read back through the header-aligned reader too.
    files = list_files(spark, out, ".csv", recursive=True)
    combined = read_csv_logs(spark, files)
    assert combined.count() == 3
    assert set(combined.columns) == {
        "log_file", "line_no", "dl_cancel_reason", "dl_login_method", "dl_member_id", "dl_study_id", "event", "timestamp"
    }
    assert sorted(r.line_no for r in combined.collect()) == [1, 1, 2]
