"""Tables that several loads write: locks, parallel event loads, and compaction."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import session
from starforge.jobs import event_star
from starforge.jobs.common import activity_log
from starforge.sources import day_table
from starforge.sources.locks import TurnLost, one_at_a_time

from .conftest import duck_over

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.DateType())])


def test_only_one_thread_holds_a_lock(spark):
    folder = session.new_work_dir(spark, "lock")
    inside, most, turns = [0], [0], []

    def work(i):
        with one_at_a_time(spark, folder, poll_seconds=0.01):
            inside[0] += 1
            most[0] = max(most[0], inside[0])
            time.sleep(0.02)
            turns.append(i)
            inside[0] -= 1

    threads = [threading.Thread(target=work, args=(i,)) for i in range(8)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert most[0] == 1 and sorted(turns) == list(range(8))


def test_an_abandoned_turn_ends_with_its_lease(spark):
    folder = session.new_work_dir(spark, "lock")
    with one_at_a_time(spark, folder) as check:
        check()
        with pytest.raises(TimeoutError):
            with one_at_a_time(spark, folder, wait_seconds=0.2, poll_seconds=0.05):
                pass
        time.sleep(0.3)
        with one_at_a_time(spark, folder, lease_seconds=0.1):
            with pytest.raises(TurnLost):
                check()


def _loaded(spark, loads=12):
    path = session.new_work_dir(spark, "day_table")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    for i in range(loads):
        day_table.append_days(spark.createDataFrame([(i, d) for d in days], SCHEMA), path, "day")
    return path, sorted((i, str(d)) for i in range(loads) for d in days)


def _rows(spark, path):
    return sorted((r.n, str(r.day)) for r in day_table.read_days(spark, path, SCHEMA, "day").collect())


def test_compaction_keeps_rows_and_runs_once(spark):
    path, want = _loaded(spark)
    assert _rows(spark, path) == want
    report = {r.day: (r.files_before, r.files_after) for r in day_table.compact_days(spark, path, SCHEMA, "day").collect()}
    assert report == {"2024-01-01": (12, 1), "2024-01-02": (12, 1), None: (12, 1)}
    files = day_table.read_days(spark, path, SCHEMA, "day").inputFiles()
    assert len(files) == 3 and _rows(spark, path) == want
    day_table.compact_days(spark, path, SCHEMA, "day")
    assert sorted(day_table.read_days(spark, path, SCHEMA, "day").inputFiles()) == sorted(files)
    # A later load touches one day; only that day is merged again.
    day_table.append_days(spark.createDataFrame([(99, dt.date(2024, 1, 2))], SCHEMA), path, "day")
    day_table.compact_days(spark, path, SCHEMA, "day")
    assert _rows(spark, path) == sorted([*want, (99, "2024-01-02")])
    assert len(set(files) & set(day_table.read_days(spark, path, SCHEMA, "day").inputFiles())) == 2


def test_a_stopped_compaction_loses_nothing(spark, monkeypatch):
    path, want = _loaded(spark, loads=3)
    calls = []

    def stop_at_second_day(*args):
        calls.append(args)
        if len(calls) == 6:  # three days are listed first, then each merged day
            raise KeyboardInterrupt
        return files(*args)

    files = day_table._files
    monkeypatch.setattr(day_table, "_files", stop_at_second_day)
    with pytest.raises(KeyboardInterrupt):
        day_table.compact_days(spark, path, SCHEMA, "day")
    monkeypatch.undo()
    assert sorted(day_table.generations(spark, path).values()) == [0, 1, 1]
    assert _rows(spark, path) == want
    day_table.compact_days(spark, path, SCHEMA, "day")
    assert sorted(day_table.generations(spark, path).values()) == [1, 1, 1]
    assert _rows(spark, path) == want


def test_an_empty_table_compacts_to_nothing(spark):
    path = session.new_work_dir(spark, "day_table")
    assert day_table.compact_days(spark, path, SCHEMA, "day").count() == 0
    assert _rows(spark, path) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_at_the_same_time_share_no_ids(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    log = activity_log(spark, tables)
    odd = F.coalesce(F.regexp_extract("log_file", r"_\d{6}(\d{2})", 1).try_cast("int") % 2 == 1, F.lit(False))
    got = event_star.event_star_parallel_loads(spark, tables, [log.where(odd), log.where(~odd)]).toPandas()
    assert not got.duplicated(["dimension", "natural_key"]).any()
    assert not got[got.is_new].duplicated(["dimension", "surrogate_id"]).any()
    staged = event_star.stage_event_log(spark, tables).toPandas()
    con = duck_over(tables)
    sources = {
        "member": ("dl_member_id", "member_dim", "member_id"),
        "event_type": ("event", "event_type_dim", "event_type_id"),
        "study": ("dl_study_id", "study_dim", "study_id"),
        "date": ("date", "date_dim", "date_id"),
        "time": ("time", "time_dim", "time_id"),
    }
    for name, (column, dim, id_col) in sources.items():
        stored = {k: i for k, i in con.execute(f"SELECT {column}::text, min({id_col}) FROM {dim} GROUP BY 1").fetchall()}
        counts = staged[column].astype(object).where(staged[column].notna(), None).value_counts(dropna=False).to_dict()
        counts = {None if k != k else k: n for k, n in counts.items()}
        part = got[got.dimension == name]
        keys = [None if k != k else k for k in part.natural_key]
        assert set(keys) == set(stored) | set(counts)
        top = max(stored.values())
        for key, found, new, facts in zip(keys, part.surrogate_id, part.is_new, part.facts):
            assert new == (key not in stored) and facts == counts.get(key, 0)
            assert found > top if new else found == stored[key]
