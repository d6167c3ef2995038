"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starforge import session
from starforge.operators.dimensions import first_seen_keys
from starforge.operators.numbering import number_rows
from starforge.operators.sessions import sessions
from starforge.operators.staging import first_copies


def test_numbering_matches_a_sorted_enumeration(spark):
    session.prepare(spark)
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, i int")
    got = number_rows(df, order_by=["k", "i"], out_col="pos", group_by=["g"], num_partitions=7)
    positions = {(r.g, r.i): r.pos for r in got.collect()}
    for group in ("a", "b", None):
        members = sorted((k, i) for g, k, i in rows if g == group)
        for pos, (_, i) in enumerate(members, start=1):
            assert positions[(group, i)] == pos


def test_numbering_without_groups_and_with_offset(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    got = number_rows(df, order_by=["k"], out_col="pos", offset=10, num_partitions=5)
    ranked = sorted((r.k, r.pos) for r in got.collect())
    assert [p for _, p in ranked] == list(range(11, 5011))


def test_lines_are_divided_equally_and_keep_their_first_copy(spark):
    session.prepare(spark)
    # Made-up lines; every thousandth of a file has an older and a newer copy.
    file = F.format_string("event_log_2024010%d_s000.csv", F.col("id") % 2 + 1)
    lines = spark.range(60_000).select(file.alias("log_file"), F.floor(F.col("id") / 2).alias("line_no"), F.lit(1).alias("_age"))
    copies = lines.where("line_no % 1000 = 0")
    rows = lines.unionByName(copies.withColumn("_age", F.lit(2))).unionByName(copies.withColumn("_age", F.lit(0)))
    found = first_copies(rows).withColumn("task", F.spark_partition_id()).cache()
    assert found.count() == found.select("log_file", "line_no").distinct().count() == 60_000
    assert found.where("_age != if(line_no % 1000 = 0, 0, 1)").count() == 0
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 1.2 * min(sizes)


def _brute_sessions(events, gap):
    by_key = {}
    for key, ts in sorted(events):
        by_key.setdefault(key, []).append(ts)
    out = []
    for key, times in by_key.items():
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_bucket_edges(spark):
    session.prepare(spark)
    rng = random.Random(3)
    base = dt.datetime(2024, 4, 1)
    events = []
    for key in ["u1", "u2", "u3"]:
        t = base
        for _ in range(300):
            # Gaps around the thirty-minute limit, including exactly thirty minutes.
            t += dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 5400]))
            events.append((key, t))
    df = spark.createDataFrame(events, "member string, ts timestamp")
    gap = dt.timedelta(minutes=30)
    got = sessions(df, "member", "ts", 30 * 60 * 1_000_000, bucket_micros=600_000_000)
    rows = sorted((r.member, r.session_start, r.session_end, r.events) for r in got.collect())
    assert rows == _brute_sessions(events, gap)


def test_salted_lookup_equals_broadcast_lookup(spark, monkeypatch):
    # Made-up rows: one key carries most rows, NULL is a key, one key is missing.
    from starforge.model import DIM_STUDY
    from starforge.operators import lookups

    rows = [("study_hot", i) for i in range(300)] + [(None, 1000 + i) for i in range(200)]
    rows += [(f"study_{i % 7}", 2000 + i) for i in range(50)] + [("study_missing", 3000)]
    df = spark.createDataFrame(rows, "dl_study_id string, line_no int").withColumn("log_file", F.lit("f"))
    dim = spark.createDataFrame(
        [(1, None), (2, "study_hot")] + [(10 + i, f"study_{i}") for i in range(7)] + [(99, "study_hot")],
        "study_id bigint, dl_study_id string",
    )
    expected = sorted(tuple(r) for r in lookups.lookup_id(df, dim, DIM_STUDY).select("line_no", "study_id").collect())
    monkeypatch.setattr(lookups, "BROADCAST_DIM_ROWS", 0)
    hot = lookups.hot_keys(df, ["dl_study_id"], share=0.1)["dl_study_id"]
    assert set(hot) == {"study_hot", None}
    salted = lookups.lookup_id(df, dim, DIM_STUDY, hot=hot, salt_from=["log_file", "line_no"])
    got = sorted(tuple(r) for r in salted.select("line_no", "study_id").collect())
    assert got == expected
    assert dict(expected)[3000] is None and dict(expected)[0] == 2


def test_numbering_with_a_shuffled_summary(spark, monkeypatch):
    from starforge.operators import numbering

    monkeypatch.setattr(numbering, "MAX_BROADCAST_SUMMARY_ROWS", 0)
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 31 % 3001).alias("k"))
    got = numbering.number_rows(df, order_by=["k"], out_col="pos", group_by=["g"], num_partitions=6)
    for g in range(3):
        positions = [r.pos for r in got.where(F.col("g") == g).orderBy("k").collect()]
        assert positions == list(range(1, 1001))


def test_numbering_with_coalesced_ranges(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 4000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 4001).alias("k"))
        got = number_rows(df, order_by=["k"], out_col="pos", group_by=["g"])
        for g in range(2):
            positions = [r.pos for r in got.where(F.col("g") == g).orderBy("k").collect()]
            assert positions == list(range(1, 2001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_salted_composite_lookup_equals_broadcast_lookup(spark, monkeypatch):
    # Made-up order lines: one (name, region) pair carries most rows; NULL regions occur.
    from starforge.model import DIM_CUSTOMER
    from starforge.operators import lookups

    rows = [("Kim", "Seoul", i) for i in range(300)] + [("Cho", None, 1000 + i) for i in range(100)]
    rows += [(f"Lee{i % 5}", "Busan", 2000 + i) for i in range(40)] + [("Park", "Jeju", 3000)]
    df = spark.createDataFrame(rows, "customer_name string, region string, line_no int").withColumn("log_file", F.lit("f"))
    dim = spark.createDataFrame(
        [(1, "Kim", "Seoul"), (2, "Cho", None)] + [(10 + i, f"Lee{i}", "Busan") for i in range(5)],
        "customer_id bigint, customer_name string, region string",
    )
    expected = sorted(tuple(r) for r in lookups.lookup_id(df, dim, DIM_CUSTOMER).select("line_no", "customer_id").collect())
    monkeypatch.setattr(lookups, "BROADCAST_DIM_ROWS", 0)
    hot = lookups.hot_key_tuples(df, ["customer_name", "region"], share=0.1)
    assert set(hot) == {("Kim", "Seoul"), ("Cho", None)}
    salted = lookups.lookup_id(df, dim, DIM_CUSTOMER, hot=hot, salt_from=["log_file", "line_no"])
    got = sorted(tuple(r) for r in salted.select("line_no", "customer_id").collect())
    assert got == expected
    assert dict(expected)[3000] is None and dict(expected)[1000] == 2


def test_first_rows_of_keys_are_found_in_a_hash_table(spark):
    """Keys are reduced before any sort, whose memory would grow with the rows of a task."""
    rows = [("f2", 1, "x"), ("f1", 9, "x"), ("f1", 3, "x"), ("f2", 5, None), ("f2", 4, None)]
    seen = first_seen_keys(spark.createDataFrame(rows, "log_file string, line_no long, k string"), ("k",))
    assert {tuple(r) for r in seen.collect()} == {("x", "f1", 3), (None, "f2", 4)}
    plan = seen._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert "HashAggregate" in [line for line in plan if "Aggregate" in line][-1]
