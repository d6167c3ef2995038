"""Predictive jobs: member churn, cancellation risk and the login forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import models
from starforge.jobs.common import staged_log


def member_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of each member active in the log's last week."""
    return models.member_churn(staged_log(spark, tables_dir))


def cancel_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of each study matching."""
    return models.cancel_risk(staged_log(spark, tables_dir))


def daily_login_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily logins per login method for the week after the log."""
    logins = staged_log(spark, tables_dir, F.col("event") == "member_login")
    return models.login_forecast(models.daily_logins(logins))
