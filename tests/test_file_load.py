"""Event files whose date is an argument. The records are made up for this test."""

from __future__ import annotations

import pytest

from starforge import session
from starforge.plans.file_load import load_event_files, quarantined_records, staged_records


def _file(tmp_path, name, *records):
    (tmp_path / name).write_text('"event","timestamp","dl_cancel_reason"\n' + "".join(r + "\n" for r in records))
    return str(tmp_path / name)


def test_a_date_is_replaced_and_others_stay(spark, tmp_path):
    table = f"{session.new_work_dir(spark, 'file-load')}/staged"
    good = '"study_cancel","2024-04-01T10:00:00Z","no\n\ntime, ""sorry"""'
    first = _file(tmp_path, "a.csv", good, '"member_login","soon",""')
    load_event_files(spark, {first: "20240401", _file(tmp_path, "b.csv", good): "20240402"}, table)
    rows = {(r.load_date, r.row_index): r for r in staged_records(spark, table).collect()}
    assert rows.keys() == {("20240401", 0), ("20240402", 0)}
    assert rows["20240401", 0].dl_cancel_reason == 'no\n\ntime, "sorry"' and rows["20240401", 0].dl_member_id is None
    assert [tuple(r) for r in quarantined_records(spark, table).collect()] == [("20240401", 1, "soon")]
    load_event_files(spark, {_file(tmp_path, "c.csv"): "20240401"}, table)
    assert [r.load_date for r in staged_records(spark, table).collect()] == ["20240402"]
    assert quarantined_records(spark, table).count() == 0


def test_unknown_files_are_refused(spark, tmp_path):
    (tmp_path / "x.csv").write_text("colour,size\nred,1\n")
    with pytest.raises(ValueError, match="known column"):
        load_event_files(spark, {str(tmp_path / "x.csv"): "20240401"}, str(tmp_path / "staged"))
