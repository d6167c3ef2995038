"""Report jobs over a folder's activity_log (and stored member dimensions).

Each job stages the raw log (distinct lines, valid event times, UTC keys) and
runs one report of `starforge.plans.usage`, `audits` or `behaviour` on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import session
from starforge.operators.components import connected_components
from starforge.operators.staging import distinct_lines
from starforge.plans import audits, behaviour, graph, usage
from starforge.jobs.common import activity_log, staged_log, stored_dimensions, table


def _event_is(*events: str) -> F.Column:
    return F.col("event").isin(*events)


def _has_member() -> F.Column:
    return F.col("dl_member_id").isNotNull()


def daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active members and events per UTC event day."""
    return usage.daily_active_members(staged_log(spark, tables_dir))


def approx_daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and approximate distinct members per UTC event day."""
    return usage.approx_daily_active_members(staged_log(spark, tables_dir))


def weekly_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active members, events and joins per ISO week."""
    return usage.weekly_active_members(staged_log(spark, tables_dir))


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and members per UTC day and event type."""
    return usage.event_type_daily_counts(staged_log(spark, tables_dir))


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of day and event type, and per active day."""
    return usage.hourly_activity_profile(staged_log(spark, tables_dir))


def login_method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logins per normalised login method and UTC day."""
    return usage.login_method_share(staged_log(spark, tables_dir, _event_is("member_login")))


def cancel_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per normalised reason."""
    return usage.cancel_reason_counts(staged_log(spark, tables_dir, _event_is("study_cancel")))


def matching_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchings per UTC day and normalised matching type."""
    return usage.matching_type_daily(staged_log(spark, tables_dir, _event_is("study_matching")))


def study_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchings, cancellations and completions per study."""
    return usage.study_funnel(staged_log(spark, tables_dir, _event_is("study_matching", "study_cancel", "study_complete")))


def top_studies_by_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten studies with the most completions."""
    return usage.top_studies_by_completion(staged_log(spark, tables_dir, _event_is("study_complete")))


def member_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile row per member."""
    return usage.member_activity_summary(staged_log(spark, tables_dir, _has_member()))


def study_completion_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed share of finished studies per UTC day."""
    return usage.study_completion_rate_daily(staged_log(spark, tables_dir, _event_is("study_complete", "study_cancel")))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile delivery delay per event type."""
    return usage.approx_lateness_quantiles(staged_log(spark, tables_dir))


def heavy_hitter_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members producing at least 1% of the events."""
    return usage.heavy_hitter_members(staged_log(spark, tables_dir, _has_member()))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per receive day."""
    return audits.late_event_report(staged_log(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event contents delivered on more than one distinct line."""
    return audits.duplicate_event_report(activity_log(spark, tables_dir))


def unresolved_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged keys and rows the stored dimensions cannot resolve, per dimension."""
    return audits.unresolved_key_audit(staged_log(spark, tables_dir), stored_dimensions(spark, tables_dir))


def key_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member keys written in several case or white-space spellings."""
    return audits.key_variant_audit(distinct_lines(activity_log(spark, tables_dir)))


def event_type_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines whose event name is not a known event type."""
    return audits.event_type_conformance(staged_log(spark, tables_dir))


def member_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sessions split by more than thirty minutes of inactivity."""
    return behaviour.member_sessions(staged_log(spark, tables_dir, _has_member()))


def member_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-one and day-seven retention per join-day cohort."""
    return behaviour.member_retention_cohorts(staged_log(spark, tables_dir, _has_member()))


def matching_to_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matching's next completion or cancellation of the same study by the member."""
    return behaviour.matching_to_outcome(
        staged_log(spark, tables_dir, _event_is("study_matching", "study_cancel", "study_complete"))
    )


def inactive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members without any staged event."""
    return behaviour.inactive_members(staged_log(spark, tables_dir), table(spark, tables_dir, "member_dim"))


def deleted_member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted members and their activity after deletion."""
    return behaviour.deleted_member_activity(staged_log(spark, tables_dir, _has_member()))


def matching_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each unordered pair of members was matched."""
    return behaviour.matching_pair_counts(staged_log(spark, tables_dir, _event_is("study_matching")))


def matching_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members grouped into communities connected by study matchings."""
    session.checkpoint_root(spark)
    components = connected_components(
        graph.matching_edges(staged_log(spark, tables_dir, _event_is("study_matching")))
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("dl_member_id"), "component", F.col("component_size").cast("bigint")
    )


def member_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank score of each member in the directed, weighted matching graph."""
    session.checkpoint_root(spark)
    ranks = graph.pagerank(graph.matching_edges(staged_log(spark, tables_dir, _event_is("study_matching"))))
    return ranks.select(F.col("node").alias("dl_member_id"), "score")


def dimension_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New dimension keys per receive day and the rows that carried them."""
    return audits.dimension_growth_by_day(staged_log(spark, tables_dir), stored_dimensions(spark, tables_dir))
