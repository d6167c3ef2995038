"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge.jobs import reports
from starforge.jobs.common import staged_log


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_daily_active_members_within_three_percent(spark, folder):
    approx = {r.event_date: (r.events, r.approx_active_members) for r in reports.approx_daily_active_members(spark, folder).collect()}
    exact = {r.event_date: (r.events, r.active_members) for r in reports.daily_active_members(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, (events, members) in exact.items():
        assert approx[day][0] == events
        assert abs(approx[day][1] - members) <= 0.03 * members


def test_lateness_quantiles_rank_within_one_percent(spark, folder):
    staged = staged_log(spark, folder)
    delays = staged.select(
        "event", ((F.unix_micros("received_at") - F.unix_micros("event_timestamp")) / F.lit(1e6)).alias("d")
    ).collect()
    by_event = {}
    for r in delays:
        by_event.setdefault(r.event, []).append(r.d)
    for r in reports.approx_lateness_quantiles(spark, folder).collect():
        values = by_event[r.event]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_delay), (0.95, r.p95_delay)):
            below = sum(1 for x in values if x <= v) / len(values)
            above = sum(1 for x in values if x >= v) / len(values)
            assert below >= q - 0.01 and above >= 1 - q - 0.01


def test_heavy_hitters_bounds(spark, folder):
    counts = {}
    for r in staged_log(spark, folder).where(F.col("dl_member_id").isNotNull()).select("dl_member_id").collect():
        counts[r.dl_member_id] = counts.get(r.dl_member_id, 0) + 1
    n = sum(counts.values())
    got = {r.dl_member_id: r.est_events for r in reports.heavy_hitter_members(spark, folder).collect()}
    for member, f in counts.items():
        if f >= 0.01 * n:
            assert member in got
        if f < 0.005 * n:
            assert member not in got
    for member, est in got.items():
        assert abs(est - counts[member]) <= 0.005 * n
