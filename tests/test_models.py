"""Predictive jobs: held-out quality on the tables and recovery of planted signal."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from starforge.jobs.common import staged_log
from starforge.model import EVENT_LOG_SCHEMA
from starforge.operators.staging import stage_events
from starforge.plans import models


@pytest.fixture(scope="module")
def staged(spark, data_root):
    return staged_log(spark, os.path.join(data_root, "sf0.01")).persist()


def _last_day(rows):
    return rows.agg(F.max("dn")).first()[0]


def test_churn_beats_chance_and_is_calibrated_on_a_later_week(staged):
    snapshots = models.churn_snapshots(models.member_daily_activity(staged)).persist()
    observed = snapshots.where(F.col("dn") <= _last_day(snapshots) - 7)
    found = models.held_out_quality(observed, models.CHURN_FEATURES, _last_day(observed) - 6)
    assert found["held_out_auc"] > 0.55
    assert abs(found["mean_prediction"] - found["observed_rate"]) < 0.05
    rows = models.member_churn(staged).collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.dl_member_id for r in rows}) == len(rows)


def test_cancel_risk_scores_every_matching_and_is_calibrated(staged):
    scores = models.cancel_risk(staged).persist()
    matchings = staged.where(
        (F.col("event") == "study_matching") & F.col("dl_member_id").isNotNull() & F.col("dl_study_id").isNotNull()
    ).count()
    assert scores.count() == matchings
    assert scores.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    rows = models.matching_features(staged).where("label is not null").persist()
    found = models.held_out_quality(rows, models.CANCEL_FEATURES, _last_day(rows) - 6)
    assert abs(found["mean_prediction"] - found["observed_rate"]) < 0.05


def test_cancel_risk_learns_a_planted_rule(spark):
    # Made-up log: manual matchings end in a cancellation, automatic ones in a completion.
    rng = random.Random(11)
    rows, line = [], 0
    start = dt.datetime(2024, 4, 1)
    for i in range(600):
        line += 1
        t = start + dt.timedelta(hours=i)
        member, study = f"user_{rng.randint(1, 40)}", f"study_{i}"
        kind = rng.choice(["AUTO", "MANUAL"])
        day = t.strftime("%Y%m%d")
        stamp = t.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((f"event_log_{day}_s000.csv", line, None, None, None, "user_99", kind, member, study, "study_matching", stamp, t))
        line += 1
        later = (t + dt.timedelta(minutes=30)).strftime("%Y-%m-%dT%H:%M:%SZ")
        outcome = "study_cancel" if kind == "MANUAL" else "study_complete"
        rows.append((f"event_log_{day}_s000.csv", line, None, None, None, None, None, member, study, outcome, later, t))
    staged = stage_events(spark.createDataFrame(rows, EVENT_LOG_SCHEMA))
    rows = models.matching_features(staged).where("label is not null")
    found = models.held_out_quality(rows, models.CANCEL_FEATURES, _last_day(rows) - 4)
    assert found["held_out_auc"] > 0.95


def test_forecast_backtest_is_no_worse_than_last_week(staged):
    daily = models.daily_logins(staged).persist()
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    forecast = {(r.login_method, r.forecast_date): r.forecast_logins for r in models.login_forecast(daily, until=cut).collect()}
    actual = {(r.login_method, r.day): r.logins for r in daily.where(F.col("day") > F.lit(cut)).collect()}
    previous = {(r.login_method, r.day + dt.timedelta(days=7)): r.logins
                for r in daily.where((F.col("day") > F.lit(cut - dt.timedelta(days=7))) & (F.col("day") <= F.lit(cut))).collect()}
    model_error = sum(abs(v - forecast.get(k, 0.0)) for k, v in actual.items())
    naive_error = sum(abs(v - previous.get(k, 0.0)) for k, v in actual.items())
    assert model_error <= naive_error * 1.05


def test_forecast_recovers_a_weekly_pattern(spark):
    # Made-up series: a fixed weekday pattern plus a steady trend.
    start = dt.date(2024, 4, 1)
    pattern = [100, 120, 90, 110, 130, 60, 50]
    rows = [("kakao", start + dt.timedelta(days=d), float(pattern[(start + dt.timedelta(days=d)).weekday()] + 2 * d))
            for d in range(35)]
    daily = spark.createDataFrame(rows, "login_method string, day date, logins double")
    got = {r.forecast_date: r.forecast_logins for r in models.login_forecast(daily, horizon=7).collect()}
    for d in range(35, 42):
        day = start + dt.timedelta(days=d)
        assert abs(got[day] - (pattern[day.weekday()] + 2 * d)) < 1e-6
