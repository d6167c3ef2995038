"""Gap-based sessions of each key's events, split so no key lands in one task.

A session is a maximal run of a key's events in which each event follows the
previous one by at most `gap`. A window over all events of a key would put a
very active key (a service account) into a single task, so events are first
split into (key, time bucket) groups:

1. Within each (key, bucket), events in time order are cut into fragments
   wherever the gap to the previous event exceeds `gap` (and at the bucket's
   first event); each fragment keeps its first and last instant, its count and
   any extra sums.
2. Fragments, far fewer than events, are ordered per key; a bucket's first
   fragment joins the previous fragment's session when the gap between them is
   within `gap`, and fragments of one session are merged.

Events are read once; the only per-key step works on fragments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_micros: int,
    *,
    tie_break: list[str] | None = None,
    sums: dict[str, F.Column] | None = None,
    bucket_micros: int = 3_600_000_000,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events and each sum in `sums`.

    An event exactly `gap_micros` after the previous one stays in the session.
    """
    sums = sums or {}
    tie_break = tie_break or []
    micros = F.unix_micros(F.col(ts))
    rows = events.select(
        key,
        *tie_break,
        micros.alias("_us"),
        F.floor(micros / F.lit(bucket_micros)).alias("_bucket"),
        *[expr.alias(name) for name, expr in sums.items()],
    )

    # Within each (key, bucket): a row starts a fragment when it is the
    # bucket's first row or follows the previous row by more than the gap.
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_us", *tie_break)
    prev = F.lag("_us").over(in_bucket)
    flagged = rows.withColumn("_starts", prev.isNull() | (F.col("_us") - prev > gap_micros))
    flagged = flagged.withColumn(
        "_start",
        F.max(F.when(F.col("_starts"), F.col("_us"))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    fragments = flagged.groupBy(key, "_bucket", "_start").agg(
        F.max("_us").alias("_f_last"),
        F.count(F.lit(1)).alias("_f_events"),
        *[F.sum(name).alias(f"_f_{name}") for name in sums],
    )

    # Across buckets: a bucket's first fragment continues the previous
    # fragment's session when the gap between them is within the limit.
    order = Window.partitionBy(key).orderBy("_bucket", "_start")
    prev_last = F.lag("_f_last").over(order)
    prev_bucket = F.lag("_bucket").over(order)
    continues = prev_last.isNotNull() & (prev_bucket != F.col("_bucket")) & (F.col("_start") - prev_last <= gap_micros)
    fragments = fragments.withColumn("_new", ~continues).withColumn(
        "_session",
        F.last(F.when(F.col("_new"), F.col("_start")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )

    merged = fragments.groupBy(key, "_session").agg(
        F.max("_f_last").alias("_s_last"),
        F.sum("_f_events").alias("events"),
        *[F.sum(f"_f_{name}").alias(name) for name in sums],
    )
    return merged.select(
        key,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_s_last").alias("session_end"),
        F.col("events").cast("bigint"),
        *[F.col(name).cast("bigint") for name in sums],
    )
