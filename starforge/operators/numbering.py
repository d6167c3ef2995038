"""Gap-free row numbering without a single-task window.

`row_number()` over a window without PARTITION BY moves every row into one
task. Here rows are range-partitioned on the sort key, sorted within each
partition and tagged with `monotonically_increasing_id()`, whose upper bits are
the partition index and lower bits the row's place within the partition. That
tagged frame is written once below the checkpoint folder, which fixes the
partition contents (a recomputation after a lost executor cannot reshuffle
them) and cuts the lineage. A summary of one row per (partition, group) then
gives each partition its offset, and a position is offset + place + 1.

The summary has at most `partitions + groups` rows, so it is broadcast only
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge import session

# Largest offset summary that is broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_SUMMARY_ROWS = 1_000_000

_MID = "_sf_mid"
_PID = "_sf_pid"
_FIRST = "_sf_first"
_BASE = "_sf_base"


def number_rows(
    df: DataFrame,
    order_by: list[str],
    out_col: str,
    *,
    group_by: list[str] | None = None,
    offset: int = 0,
    num_partitions: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Add `out_col`: 1..n (plus `offset`) in `order_by` order, restarting per `group_by`.

    `order_by` must order rows totally within a group, so positions are
    deterministic. Ascending order, NULLs first.
    """
    spark = df.sparkSession
    group_by = list(group_by or [])
    keys = group_by + list(order_by)
    path = work_dir or session.new_work_dir(spark, "numbering")
    # Without a fixed count, adaptive execution may merge neighbouring ranges
    # of a small input; merged partitions keep their order, so ids stay right.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)

    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    tagged.write.mode("overwrite").parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows").withColumn(_PID, F.shiftright(F.col(_MID), 33))

    summary = stored.groupBy(_PID, *group_by).agg(
        F.count(F.lit(1)).alias("_sf_rows"), F.min(_MID).alias(_FIRST)
    )
    running = Window.partitionBy(*group_by).orderBy(_PID) if group_by else Window.orderBy(_PID)
    summary = summary.withColumn(
        _BASE, F.sum("_sf_rows").over(running.rowsBetween(Window.unboundedPreceding, -1))
    ).select(_PID, *group_by, F.coalesce(F.col(_BASE), F.lit(0)).alias(_BASE), _FIRST)

    renamed = {g: f"_sf_g{i}" for i, g in enumerate(group_by)}
    summary = summary.select(
        F.col(_PID).alias("_sf_spid"),
        F.col(_BASE).alias("_sf_sbase"),
        F.col(_FIRST).alias("_sf_sfirst"),
        *[F.col(g).alias(a) for g, a in renamed.items()],
    )
    # The small summary is written once beside the rows, so every consumer of
    # the result reuses it and its size is read from the file footers.
    summary.write.mode("overwrite").parquet(f"{path}/offsets")
    summary = spark.read.parquet(f"{path}/offsets")
    if summary.count() <= MAX_BROADCAST_SUMMARY_ROWS:
        summary = F.broadcast(summary)
    # Group values may be NULL, so they match null-safely.
    cond = F.col(_PID) == F.col("_sf_spid")
    for g, a in renamed.items():
        cond = cond & F.col(g).eqNullSafe(F.col(a))
    joined = stored.join(summary, on=cond, how="inner")
    position = F.col("_sf_sbase") + (F.col(_MID) - F.col("_sf_sfirst")) + F.lit(1 + offset)
    return joined.withColumn(out_col, position.cast("bigint")).drop(
        _MID, _PID, "_sf_spid", "_sf_sbase", "_sf_sfirst", *renamed.values()
    )

