"""Member behaviour reports over the staged event log: sessions, cohorts,
matching outcomes, deletions and matching pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_checked
from starforge.operators.sessions import sessions

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _is(event: str):
    return F.col("event") == F.lit(event)


def member_sessions(staged: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions per member: runs of events at most `gap_micros` apart."""
    rows = staged.where(F.col("dl_member_id").isNotNull())
    found = sessions(
        rows,
        "dl_member_id",
        "event_timestamp",
        gap_micros,
        sums={"logins": F.when(_is("member_login"), 1).otherwise(0)},
    )
    seconds = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000))
    return found.select(
        "dl_member_id", "session_start", "session_end", "events", seconds.cast("bigint").alias("seconds"), "logins"
    )


def member_retention_cohorts(staged: DataFrame) -> DataFrame:
    """Members per join-day cohort and how many are active one and seven days later."""
    rows = staged.where(F.col("dl_member_id").isNotNull())
    cohorts = rows.where(_is("member_join")).groupBy("dl_member_id").agg(
        F.to_date(F.min("event_timestamp")).alias("cohort_date")
    )
    active = rows.select("dl_member_id", F.to_date("event_timestamp").alias("_day")).distinct()
    marked = cohorts.join(active, "dl_member_id", "left").groupBy("dl_member_id", "cohort_date").agg(
        F.max(F.col("_day") == F.date_add("cohort_date", 1)).alias("_d1"),
        F.max(F.col("_day") == F.date_add("cohort_date", 7)).alias("_d7"),
    )
    return marked.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("_d1")).cast("bigint").alias("retained_d1"),
        F.count_if(F.col("_d7")).cast("bigint").alias("retained_d7"),
    )


def matching_to_outcome(staged: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Each study matching with the member's next completion or cancellation of that study.

    An outcome at the same instant as the matching counts; equal outcomes are
    ordered by arrival. So that one (member, study) pair with very many rows
    never lands in a single task, rows are split into (member, study, hour)
    buckets: the next outcome is looked up within the bucket first, and
    otherwise taken from the earliest outcome of a later bucket, found by a
    window over one summary row per bucket.
    """
    keyed = staged.where(F.col("dl_member_id").isNotNull() & F.col("dl_study_id").isNotNull())
    rows = keyed.where(F.col("event").isin("study_matching", "study_complete", "study_cancel")).select(
        "log_file",
        "line_no",
        "dl_member_id",
        "dl_study_id",
        "event",
        "event_timestamp",
        F.when(_is("study_matching"), 0).otherwise(1).alias("_kind"),
        F.floor(F.unix_micros("event_timestamp") / F.lit(bucket_micros)).alias("_bucket"),
    )
    pair = ["dl_member_id", "dl_study_id"]
    outcome = F.when(
        F.col("_kind") == 1,
        F.struct(
            F.col("event_timestamp").alias("t"), F.col("log_file").alias("f"), F.col("line_no").alias("l"),
            F.col("event").alias("e"),
        ),
    )
    # An outcome at the matching's instant sorts after it, so it is ahead of it.
    ahead = (
        Window.partitionBy(*pair, "_bucket")
        .orderBy("event_timestamp", "_kind", "log_file", "line_no")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    in_bucket = rows.withColumn("_next", F.first(outcome, ignorenulls=True).over(ahead))
    buckets = rows.groupBy(*pair, "_bucket").agg(F.min(outcome).alias("_first_outcome"))
    later = Window.partitionBy(*pair).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.withColumn("_later", F.first("_first_outcome", ignorenulls=True).over(later)).select(
        *[F.col(c).alias(f"_b_{c}") for c in pair], F.col("_bucket").alias("_b_bucket"), "_later"
    )
    matchings = in_bucket.where(F.col("_kind") == 0)
    cond = (
        (matchings["dl_member_id"] == buckets["_b_dl_member_id"])
        & (matchings["dl_study_id"] == buckets["_b_dl_study_id"])
        & (matchings["_bucket"] == buckets["_b_bucket"])
    )
    found = matchings.join(buckets, cond, "left").withColumn("_o", F.coalesce("_next", "_later"))
    hours = (F.unix_micros("_o.t") - F.unix_micros("event_timestamp")) / F.lit(3_600_000_000.0)
    return found.select(
        "log_file",
        "line_no",
        "dl_member_id",
        "dl_study_id",
        F.col("event_timestamp").alias("matched_at"),
        F.col("_o.e").alias("outcome"),
        hours.alias("hours_to_outcome"),
    )


def inactive_members(staged: DataFrame, member_dim: DataFrame) -> DataFrame:
    """Stored members with no staged event, and how often others matched with them."""
    known = member_dim.where(F.col("dl_member_id").isNotNull()).select("member_id", "dl_member_id")
    active = staged.select(F.col("dl_member_id").alias("_active")).where(F.col("_active").isNotNull()).distinct()
    idle = known.join(active, known["dl_member_id"] == active["_active"], "left_anti")
    matched = (
        staged.where(_is("study_matching") & F.col("dl_matched_with").isNotNull())
        .groupBy(F.col("dl_matched_with").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return idle.join(matched, idle["dl_member_id"] == matched["_key"], "left").select(
        "member_id", "dl_member_id", F.coalesce(F.col("_matched"), F.lit(0)).cast("bigint").alias("matched_by_others")
    )


def deleted_member_activity(staged: DataFrame) -> DataFrame:
    """For members with a member_delete: when, how often, and what they did afterwards."""
    rows = staged.where(F.col("dl_member_id").isNotNull())
    deleters = (
        rows.where(_is("member_delete"))
        .groupBy("dl_member_id")
        .agg(F.min("event_timestamp").alias("deleted_at"), F.count(F.lit(1)).alias("deletes"))
    )
    later = join_checked(
        rows.select(F.col("dl_member_id").alias("_m"), "event", "event_timestamp"),
        deleters.select(F.col("dl_member_id").alias("_d"), F.col("deleted_at").alias("_at")),
        lambda left, right: (left["_m"] == right["_d"]) & (left["event_timestamp"] > right["_at"]),
        "inner",
    )
    after = later.groupBy(F.col("_m").alias("dl_member_id")).agg(
        F.count(F.lit(1)).alias("_after"), F.max(_is("member_join")).alias("_rejoined")
    )
    return deleters.join(after, "dl_member_id", "left").select(
        "dl_member_id",
        "deleted_at",
        F.col("deletes").cast("bigint"),
        F.coalesce(F.col("_after"), F.lit(0)).cast("bigint").alias("events_after"),
        F.coalesce(F.col("_rejoined"), F.lit(False)).alias("rejoined"),
    )


def matching_pair_counts(staged: DataFrame) -> DataFrame:
    """Unordered member pairs matched for a study: matchings, studies and the last time."""
    rows = staged.where(
        _is("study_matching")
        & F.col("dl_member_id").isNotNull()
        & F.col("dl_matched_with").isNotNull()
        & (F.col("dl_member_id") != F.col("dl_matched_with"))
    )
    pairs = rows.select(
        F.least("dl_member_id", "dl_matched_with").alias("member_a"),
        F.greatest("dl_member_id", "dl_matched_with").alias("member_b"),
        "dl_study_id",
        "event_timestamp",
    )
    return pairs.groupBy("member_a", "member_b").agg(
        F.count(F.lit(1)).alias("matchings"),
        F.count_distinct("dl_study_id").alias("studies"),
        F.max("event_timestamp").alias("last_matched"),
    )
