"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from starforge import session
from starforge.jobs import (
    event_star,
    event_star_sql,
    exports,
    order_star,
    order_star_sql,
    publish,
    publish_sql,
    reports,
    reports_sql,
)
from starforge.jobs.common import table
from starforge.plans.publish import create_fact_table, load_table

from .compare import same_rows
from .conftest import duck_over

CASES = [
    (event_star, event_star_sql, "event_star_initial_load"),
    (event_star, event_star_sql, "stage_event_log"),
    (event_star, event_star_sql, "invalid_timestamp_quarantine"),
    (event_star, event_star_sql, "dim_member_update"),
    (event_star, event_star_sql, "dim_event_type_update"),
    (event_star, event_star_sql, "dim_study_update"),
    (event_star, event_star_sql, "dim_date_update"),
    (event_star, event_star_sql, "dim_time_update"),
    (event_star, event_star_sql, "fact_event_build"),
    (event_star, event_star_sql, "event_star_backfill"),
    (event_star, event_star_sql, "event_star_replay"),
    (event_star, event_star_sql, "event_time_order"),
    (order_star, order_star_sql, "dim_customer_update"),
    (order_star, order_star_sql, "dim_product_update"),
    (order_star, order_star_sql, "fact_order_update"),
    (order_star, order_star_sql, "order_star_backfill"),
    (order_star, order_star_sql, "fact_order_line_build"),
    (order_star, order_star_sql, "products_bought_together"),
    (order_star, order_star_sql, "order_star_initial_load"),
    (order_star, order_star_sql, "order_star_validated_publish"),
    (order_star, order_star_sql, "fact_order_daily_totals"),
    (order_star, order_star_sql, "order_correction_report"),
    (order_star, order_star_sql, "customer_region_moves"),
    (order_star, order_star_sql, "sales_by_region_category"),
    (order_star, order_star_sql, "top_customers_by_amount"),
    (publish, publish_sql, "fact_staging_load"),
    (publish, publish_sql, "fact_event_merge"),
    (publish, publish_sql, "event_fact_publish"),
    (publish, publish_sql, "fact_event_day_restate"),
    (publish, publish_sql, "event_warehouse_daily_load"),
    (publish, publish_sql, "fact_event_late_restatement"),
    (publish, publish_sql, "deleted_member_erasure"),
    (publish, publish_sql, "fact_not_null_audit"),
    (publish, publish_sql, "merge_change_summary"),
    (publish, publish_sql, "fact_event_id_collisions"),
    (publish, publish_sql, "fact_referential_integrity"),
    (publish, publish_sql, "event_fact_denormalized"),
    (publish, publish_sql, "event_fact_daily_rollup"),
] + [
    (reports, reports_sql, name)
    for name in (
        "daily_active_members",
        "weekly_active_members",
        "event_type_daily_counts",
        "hourly_activity_profile",
        "login_method_share",
        "cancel_reason_counts",
        "matching_type_daily",
        "study_funnel",
        "top_studies_by_completion",
        "member_activity_summary",
        "study_completion_rate_daily",
        "late_event_report",
        "duplicate_event_report",
        "unresolved_key_audit",
        "key_variant_audit",
        "event_type_conformance",
        "member_sessions",
        "member_retention_cohorts",
        "matching_to_outcome",
        "inactive_members",
        "deleted_member_activity",
        "matching_pair_counts",
        "dimension_growth_by_day",
    )
] + [(exports, reports_sql, "event_log_daily_export")]

# These change a published fact in place, so each gets its own.
CHANGE_PUBLISHED = {
    "fact_event_merge", "event_fact_publish", "fact_event_day_restate", "event_warehouse_daily_load", "fact_event_id_collisions",
}

# The odd folder holds NULLs, repeated rows and repeated keys; sf0.001 is a clean slice.
FOLDERS = ["odd", "sf0.001"]


def _published_fact(spark, tables_dir: str) -> str:
    path = f"{session.new_work_dir(spark, 'published')}/fact_event"
    fact = table(spark, tables_dir, "event_fact")
    create_fact_table(spark, path)
    load_table(fact, path, mode="append")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("jobs,sql,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, jobs, sql, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    published = [_published_fact(spark, path)] if name in CHANGE_PUBLISHED else []
    got = getattr(jobs, name)(spark, path, *published).toPandas()
    expected = duck_over(path).execute(getattr(sql, f"{name.upper()}_SQL")).fetchdf()
    ok, why = same_rows(got, expected)
    assert ok, why
