"""CSV files with line breaks inside fields, read in many splits. The texts are made up for this test."""

from __future__ import annotations

import csv
import io
import random

import pytest

from starforge.sources.csv_records import read_records
from starforge.sources.logs import read_csv_logs, read_event_log_files


def _write(path, header, rows, end="\n"):
    out = io.StringIO(newline="")
    writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end)
    writer.writerow(header)
    writer.writerows([["" if v is None else v for v in r] for r in rows])
    path.write_bytes(out.getvalue().encode())


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_any_split(spark, tmp_path, small_splits, end):
    rng = random.Random(2)
    texts = ["a", "", 'say "x"', "two\nlines", "\n\n", ' , "\n"" ', "ünï\r\ncode", "x" * 700 + "\n" + '"' * 5, "007", " pad "]
    want = {}
    for i in range(4):
        header = rng.sample(["event", "dl_member_id", "note, long"], 3 - i % 2)
        rows = [[rng.choice(texts) for _ in header[1:]] + [f"r{j}"] for j in range(60)]
        _write(tmp_path / f"log{i}.csv", header, rows, end)
        for j, r in enumerate(rows):
            want[f"log{i}.csv", j + 1] = {k: v or None for k, v in zip(header, r, strict=True)}
    frame = read_csv_logs(spark, [f"{tmp_path}/log{i}.csv" for i in range(4)])
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    got = {(r.log_file, r.line_no): r.asDict() for r in frame.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert {k: got[key][k] for k in ("event", "dl_member_id", "note, long")} == {
            k: values.get(k) for k in ("event", "dl_member_id", "note, long")
        }


def test_parts_of_a_log_are_numbered_in_a_row(spark, tmp_path):
    folder = tmp_path / "event_log_20240401.csv"
    folder.mkdir()
    for part in range(3):
        _write(folder / f"part-{part}.csv", ["event"], [[f"{part}{i}\n"] for i in range(4)])
    rows = read_event_log_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.log_file, r.line_no, r.event) for r in rows] == [
        ("event_log_20240401.csv", 4 * p + i + 1, f"{p}{i}\n") for p in range(3) for i in range(4)
    ]


def test_files_without_a_known_column_are_refused(spark, tmp_path):
    _write(tmp_path / "event_log_20240401.csv", ["x", "y"], [["1", "2"]])
    with pytest.raises(ValueError, match="known column"):
        read_event_log_files(spark, str(tmp_path))


def test_counts_run_on_over_batches_and_whole_lines_stay_where_they_are_read(spark, tmp_path):
    """Records are numbered without moving the lines of a file to other tasks."""
    _write(tmp_path / "log.csv", ["event"], [[f"e{i}"] for i in range(50)])
    _write(tmp_path / "broken.csv", ["event"], [[f"e\n{i}"] for i in range(50)])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        whole = read_csv_logs(spark, [str(tmp_path / "log.csv")])
        assert sorted((r.line_no, r.event) for r in whole.collect()) == [(i + 1, f"e{i}") for i in range(50)]
        both = read_csv_logs(spark, [str(tmp_path / "log.csv"), str(tmp_path / "broken.csv")])
        assert sorted((r.line_no, r.event) for r in both.where("log_file = 'broken.csv'").collect()) == [
            (i + 1, f"e\n{i}") for i in range(50)
        ]
        assert both.count() == 100
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Exchange hashpartitioning" not in whole._jdf.queryExecution().executedPlan().toString()


def test_lines_without_line_breaks_are_read_as_records_at_once(spark, tmp_path):
    """The log is made up for this test."""
    path = tmp_path / "event_log_20240401_s000.csv"
    path.write_bytes(b'a,b\r\n1,"x, y"\r\n2,"say ""hi"""\r\n')
    records = read_records(spark, [str(path)])
    assert sorted((r.record, r.text) for r in records.collect()) == [(0, "a,b"), (1, '1,"x, y"'), (2, '2,"say ""hi"""')]
    assert "MapInArrow" not in records._jdf.queryExecution().toString()
