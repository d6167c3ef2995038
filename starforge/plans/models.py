"""Predictive reports over the staged event log.

* Member churn: will an active member delete their account within a week?
* Cancellation risk: will a study matching end in a cancellation rather than a
  completion?
* Login forecast: daily logins per login method for the coming week.

Features are built with window functions over per-member daily aggregates,
so a very active member contributes one row per active day, never one task
per member's raw events. The classifiers are Spark ML logistic regressions,
trained on earlier days; `held_out_quality` checks them on later ones. The forecast
fits a trend plus weekday model per login method with `applyInPandas`, where
each group is one method's daily series (one row per day).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import canonical
from starforge.functions.timestamps import receive_day
from starforge.plans.behaviour import matching_to_outcome
from starforge.sources.tables import written

CHURN_FEATURES = ["events_7d", "logins_7d", "matchings_7d", "cancels_7d", "completes_7d", "active_days_7d",
                  "deletes_so_far", "tenure_days", "events_so_far"]
CANCEL_FEATURES = ["manual", "self_match", "hour", "weekend", "prior_matchings", "prior_cancels",
                   "prior_completes", "prior_cancel_share"]


def _is(event: str):
    return F.col("event") == F.lit(event)


def _day_number(day) -> F.Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def member_daily_activity(staged: DataFrame) -> DataFrame:
    """One row per (member, UTC day) with the day's event counts."""
    return (
        staged.where(F.col("dl_member_id").isNotNull())
        .groupBy("dl_member_id", F.to_date("event_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is("member_login")).alias("logins"),
            F.count_if(_is("study_matching")).alias("matchings"),
            F.count_if(_is("study_cancel")).alias("cancels"),
            F.count_if(_is("study_complete")).alias("completes"),
            F.count_if(_is("member_delete")).alias("deletes"),
        )
        .withColumn("dn", _day_number(F.col("day")))
    )


def _classifier(features: list[str]) -> Pipeline:
    # Rows are not weighted: the model then predicts the observed rate on average, so its
    # output can be read as a probability.
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def held_out_quality(rows: DataFrame, features: list[str], first_test_day: int) -> dict[str, float]:
    """How a model trained on days before `first_test_day` does on the rest.

    `held_out_auc` is 0.5 for a model without skill; `mean_prediction` should be close to
    `observed_rate`. Empty if either part lacks one of the two outcomes.
    """
    train, test = rows.where(F.col("dn") < first_test_day), rows.where(F.col("dn") >= first_test_day)
    if any(part.select("label").distinct().count() < 2 for part in (train, test)):
        return {}
    scored = _classifier(features).fit(train).transform(test)
    means = scored.agg(F.avg(vector_to_array("probability")[1]), F.avg("label")).first()
    return {
        "held_out_auc": BinaryClassificationEvaluator(labelCol="label").evaluate(scored),
        "mean_prediction": means[0],
        "observed_rate": means[1],
    }


def churn_snapshots(daily: DataFrame, horizon: int = 7, lookback: int = 7) -> DataFrame:
    """Per member and active day: trailing-week features and whether a delete follows within `horizon` days."""
    by_member = Window.partitionBy("dl_member_id").orderBy("dn")
    trailing = by_member.rangeBetween(-(lookback - 1), 0)
    ahead = by_member.rangeBetween(1, horizon)
    so_far = by_member.rangeBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "dl_member_id",
        "day",
        "dn",
        F.sum("events").over(trailing).cast("double").alias("events_7d"),
        F.sum("logins").over(trailing).cast("double").alias("logins_7d"),
        F.sum("matchings").over(trailing).cast("double").alias("matchings_7d"),
        F.sum("cancels").over(trailing).cast("double").alias("cancels_7d"),
        F.sum("completes").over(trailing).cast("double").alias("completes_7d"),
        F.count(F.lit(1)).over(trailing).cast("double").alias("active_days_7d"),
        F.sum("deletes").over(so_far).cast("double").alias("deletes_so_far"),
        (F.col("dn") - F.min("dn").over(so_far)).cast("double").alias("tenure_days"),
        F.sum("events").over(so_far).cast("double").alias("events_so_far"),
        F.when(F.coalesce(F.sum("deletes").over(ahead), F.lit(0)) > 0, 1.0).otherwise(0.0).alias("label"),
    )


def member_churn(staged: DataFrame, horizon: int = 7) -> DataFrame:
    """Probability that each member active in the last week of the log deletes their account within `horizon` days.

    Trained on snapshots whose following days are fully observed. `at_risk` marks members
    above the rate observed in training.
    """
    snapshots = written(churn_snapshots(member_daily_activity(staged), horizon=horizon), "churn-snapshots")
    last = snapshots.agg(F.max("dn")).first()[0]
    labelled = snapshots.where(F.col("dn") <= (last or 0) - horizon)
    rate = labelled.agg(F.avg("label")).first()[0]
    if rate is None:
        return staged.sparkSession.createDataFrame(
            [], "dl_member_id string, scored_date date, churn_probability double, at_risk boolean, events_7d double"
        )
    latest = Window.partitionBy("dl_member_id").orderBy(F.col("dn").desc())
    current = snapshots.where(F.col("dn") > last - 7).withColumn("_k", F.row_number().over(latest)).where(F.col("_k") == 1)
    scored = _classifier(CHURN_FEATURES).fit(labelled).transform(current)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "dl_member_id",
        F.date_add(F.lit("1970-01-01").cast("date"), F.lit(last)).alias("scored_date"),
        probability.alias("churn_probability"),
        (probability > rate).alias("at_risk"),
        "events_7d",
    )


def matching_features(staged: DataFrame) -> DataFrame:
    """Each study matching with its outcome (if any) and features known when it happened."""
    outcomes = matching_to_outcome(staged)
    details = staged.where(_is("study_matching")).select(
        F.col("log_file").alias("_f"),
        F.col("line_no").alias("_l"),
        F.upper(F.regexp_replace("dl_matching_type", r"^\s+|\s+$", "")).alias("_type"),
        (F.col("dl_matched_with") == F.col("dl_member_id")).alias("_self"),
    )
    rows = outcomes.join(
        details, (outcomes["log_file"] == details["_f"]) & (outcomes["line_no"] == details["_l"])
    ).drop("_f", "_l")
    daily = member_daily_activity(staged)
    before = Window.partitionBy("dl_member_id").orderBy("dn").rangeBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        F.col("dl_member_id").alias("_m"),
        F.col("dn").alias("_dn"),
        F.coalesce(F.sum("matchings").over(before), F.lit(0)).cast("double").alias("prior_matchings"),
        F.coalesce(F.sum("cancels").over(before), F.lit(0)).cast("double").alias("prior_cancels"),
        F.coalesce(F.sum("completes").over(before), F.lit(0)).cast("double").alias("prior_completes"),
    )
    day = _day_number(F.to_date("matched_at"))
    rows = rows.withColumn("_dn", day)
    joined = rows.join(history, (rows["dl_member_id"] == history["_m"]) & (rows["_dn"] == history["_dn"]), "left")
    finished = F.col("prior_cancels") + F.col("prior_completes")
    return joined.select(
        "log_file",
        "line_no",
        "dl_member_id",
        "dl_study_id",
        "matched_at",
        "outcome",
        rows["_dn"].alias("dn"),
        F.when(F.col("_type") == "MANUAL", 1.0).otherwise(0.0).alias("manual"),
        F.when(F.col("_self"), 1.0).otherwise(0.0).alias("self_match"),
        F.hour("matched_at").cast("double").alias("hour"),
        F.when(F.dayofweek("matched_at").isin(1, 7), 1.0).otherwise(0.0).alias("weekend"),
        F.coalesce(F.col("prior_matchings"), F.lit(0.0)).alias("prior_matchings"),
        F.coalesce(F.col("prior_cancels"), F.lit(0.0)).alias("prior_cancels"),
        F.coalesce(F.col("prior_completes"), F.lit(0.0)).alias("prior_completes"),
        F.when(finished > 0, F.col("prior_cancels") / finished).otherwise(F.lit(0.5)).alias("prior_cancel_share"),
        F.when(F.col("outcome") == "study_cancel", 1.0).when(F.col("outcome") == "study_complete", 0.0).alias("label"),
    )


def cancel_risk(staged: DataFrame) -> DataFrame:
    """Probability that each study matching ends in a cancellation rather than a completion.

    Trained on matchings with a known outcome; empty if there is none.
    """
    rows = written(matching_features(staged), "matching-features")
    labelled = rows.where(F.col("label").isNotNull())
    columns = ["log_file", "line_no", "dl_member_id", "dl_study_id", "matched_at"]
    if labelled.isEmpty():
        return rows.select(*columns, F.lit(None).cast("double").alias("cancel_probability"), "outcome").limit(0)
    scored = _classifier(CANCEL_FEATURES).fit(labelled).transform(rows)
    return scored.select(*columns, vector_to_array(F.col("probability"))[1].alias("cancel_probability"), "outcome")


def daily_logins(staged: DataFrame, observed_only: bool = True) -> DataFrame:
    """Logins per UTC day and normalised login method.

    Days before the first receive day hold only late arrivals, which would look like days
    with hardly any login. They are left out unless `observed_only` is False.
    """
    first_receive = staged.agg(F.min(F.to_date(receive_day(F.col("log_file"))))).first()[0] if observed_only else None
    logins = staged.where(_is("member_login")).select(
        canonical(F.col("dl_login_method")).alias("login_method"), F.to_date("event_timestamp").alias("day")
    )
    if first_receive is not None:
        logins = logins.where(F.col("day") >= F.lit(first_receive))
    return logins.groupBy("login_method", "day").agg(F.count(F.lit(1)).cast("double").alias("logins"))


def login_forecast(daily: DataFrame, horizon: int = 7, until: dt.date | None = None) -> DataFrame:
    """Forecast logins per method for the `horizon` days after the history (or after `until`)."""
    bounds = daily.agg(F.min("day"), F.max("day")).first()
    first_day = bounds[0]
    last_day = until or bounds[1]
    if first_day is None:
        return daily.sparkSession.createDataFrame(
            [], "login_method string, forecast_date date, forecast_logins double"
        )
    history = daily.where(F.col("day") <= F.lit(last_day))

    def fit_and_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        # Least squares on level, trend and weekday effects over the full
        # daily grid (days without logins count as zero). Defined here so the
        # Python workers receive it whole.
        days = pd.date_range(first_day, last_day, freq="D")
        series = pdf.set_index(pd.to_datetime(pdf["day"]))["logins"].reindex(days, fill_value=0.0)

        def design(index: pd.DatetimeIndex) -> np.ndarray:
            t = (index - pd.Timestamp(first_day)).days.to_numpy(dtype=float)
            weekday = np.eye(7)[index.dayofweek.to_numpy()][:, 1:]
            return np.column_stack([np.ones(len(index)), t, weekday])

        coef, *_ = np.linalg.lstsq(design(days), series.to_numpy(), rcond=None)
        future = pd.date_range(pd.Timestamp(last_day) + pd.Timedelta(days=1), periods=horizon, freq="D")
        return pd.DataFrame(
            {
                "login_method": pdf["login_method"].iloc[0],
                "forecast_date": future.date,
                "forecast_logins": np.clip(design(future) @ coef, 0.0, None),
            }
        )

    return history.groupBy("login_method").applyInPandas(
        fit_and_forecast, "login_method string, forecast_date date, forecast_logins double"
    )
