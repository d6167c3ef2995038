"""Usage dashboard rollups over the staged event log.

Every function takes staged rows (one per distinct log line with a valid event
time) and returns a small aggregate. Keys compare exactly as written; NULL
groups are kept as their own group where the dashboard shows them. All of it is
partial-then-final aggregation, so a very frequent key is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import canonical, nfc_trimmed
from starforge.sources.tables import written


def _event_date() -> F.Column:
    return F.to_date(F.col("event_timestamp"))


def _is(event: str):
    return F.col("event") == F.lit(event)


def daily_active_members(staged: DataFrame) -> DataFrame:
    return staged.groupBy(_event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("dl_member_id").alias("active_members")
    )


def approx_daily_active_members(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events per day exactly, distinct members by HyperLogLog++ (relative sd `rsd`)."""
    return staged.groupBy(_event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("dl_member_id", rsd).cast("bigint").alias("approx_active_members"),
    )


def week_start(day) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def weekly_active_members(staged: DataFrame) -> DataFrame:
    return staged.groupBy(week_start(_event_date()).alias("week_start")).agg(
        F.count_distinct("dl_member_id").alias("active_members"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("member_join")).cast("bigint").alias("new_joins"),
    )


def event_type_daily_counts(staged: DataFrame) -> DataFrame:
    return staged.groupBy(_event_date().alias("event_date"), "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("dl_member_id").alias("members")
    )


def hourly_activity_profile(staged: DataFrame) -> DataFrame:
    counts = staged.groupBy(F.hour("event_timestamp").alias("hour"), "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(_event_date()).alias("days")
    )
    return counts.withColumn("per_day", F.col("events") / F.col("days"))


def login_method_share(staged: DataFrame) -> DataFrame:
    logins = staged.where(_is("member_login")).groupBy(
        _event_date().alias("event_date"), canonical(F.col("dl_login_method")).alias("login_method")
    ).agg(F.count(F.lit(1)).alias("logins"))
    per_day = Window.partitionBy("event_date")
    return logins.withColumn("share", F.col("logins") / F.sum("logins").over(per_day))


def cancel_reason_counts(staged: DataFrame) -> DataFrame:
    cancels = staged.where(_is("study_cancel")).select(
        nfc_trimmed(F.col("dl_cancel_reason")).alias("reason"), "dl_member_id"
    )
    counts = cancels.groupBy("reason").agg(
        F.count(F.lit(1)).alias("cancels"), F.count_distinct("dl_member_id").alias("members")
    )
    return counts.withColumn("chars", F.char_length("reason").cast("int"))


def matching_type_daily(staged: DataFrame) -> DataFrame:
    matchings = staged.where(_is("study_matching"))
    kind = F.upper(F.regexp_replace(F.col("dl_matching_type"), r"^\s+|\s+$", ""))
    return matchings.groupBy(_event_date().alias("event_date"), kind.alias("matching_type")).agg(
        F.count(F.lit(1)).alias("matchings"),
        F.count_if(F.col("dl_matched_with") == F.col("dl_member_id")).cast("bigint").alias("self_matches"),
    )


def study_funnel(staged: DataFrame) -> DataFrame:
    rows = staged.where(
        F.col("dl_study_id").isNotNull() & F.col("event").isin("study_matching", "study_cancel", "study_complete")
    )
    counts = rows.groupBy("dl_study_id").agg(
        F.count_if(_is("study_matching")).cast("bigint").alias("matchings"),
        F.count_if(_is("study_cancel")).cast("bigint").alias("cancels"),
        F.count_if(_is("study_complete")).cast("bigint").alias("completes"),
        F.count_distinct("dl_member_id").alias("members"),
    )
    finished = F.col("completes") + F.col("cancels")
    return counts.withColumn("completion_rate", F.when(finished > 0, F.col("completes") / finished))


def top_studies_by_completion(staged: DataFrame, top: int = 10) -> DataFrame:
    rows = staged.where(_is("study_complete") & F.col("dl_study_id").isNotNull())
    counts = rows.groupBy("dl_study_id").agg(
        F.count(F.lit(1)).alias("completes"), F.count_distinct("dl_attendee_id").alias("attendees")
    )
    # A top-k sort keeps `top` rows per partition and merges them; no global sort.
    leaders = counts.orderBy(F.col("completes").desc(), "dl_study_id").limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(F.col("completes").desc(), "dl_study_id")))
    return ranked.select("rank", "dl_study_id", "completes", "attendees")


def member_activity_summary(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("dl_member_id").isNotNull())
    return rows.groupBy("dl_member_id").agg(
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_event_date()).alias("active_days"),
        F.count_if(_is("member_login")).cast("bigint").alias("logins"),
        F.count_if(_is("study_complete")).cast("bigint").alias("completes"),
    )


def study_completion_rate_daily(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("event").isin("study_complete", "study_cancel"))
    counts = rows.groupBy(_event_date().alias("event_date")).agg(
        F.count_if(_is("study_complete")).cast("bigint").alias("completes"),
        F.count_if(_is("study_cancel")).cast("bigint").alias("cancels"),
        F.count_distinct("dl_study_id").alias("studies"),
    )
    return counts.select(
        "event_date",
        "completes",
        "cancels",
        (F.col("completes") / (F.col("completes") + F.col("cancels"))).alias("completion_rate"),
        "studies",
    )


def approx_lateness_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of delivery delay per event type (rank error 1/accuracy)."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_timestamp")) / F.lit(1e6)
    quantiles = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return staged.groupBy("event").agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q")).select(
        "event", "rows", F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p95_delay")
    )


def heavy_hitter_members(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Members carrying at least `share` of the rows with a member, with their counts.

    Counts are exact: a map-side combined count per member, so a member with a
    large share of the rows is reduced before the shuffle.
    """
    rows = staged.where(F.col("dl_member_id").isNotNull())
    counts = written(rows.groupBy("dl_member_id").agg(F.count(F.lit(1)).alias("est_events")), "member-counts")
    total = counts.agg(F.sum("est_events")).first()[0] or 0
    return counts.where(F.col("est_events") >= F.lit(share * total))
