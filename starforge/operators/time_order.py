"""Gap-free positions of events in time order, from a histogram of their times.

Counting the events of each minute tells how many come before it, so a minute's events
only have to be sorted among themselves: rows are shuffled once, by minute, and never
sampled or written on the way. A minute with too many events for one task is divided by
millisecond, then by instant, then by the columns that break ties.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_checked
from starforge.sources.tables import written

# Rows that one task sorts.
CROWDED_ROWS = 1_000_000
# Lines of one file that one task sorts where all have the same instant.
LINE_BLOCK = 100_000


def _same(columns: list[str]):
    return lambda a, b: reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[f"{c}_of"]) for c in columns])


def number_by_time(
    rows: DataFrame, out_col: str, *, batch_col: str | None = None, crowded_rows: int = CROWDED_ROWS
) -> DataFrame:
    """Add `out_col`: 1..n by (event_timestamp, log_file, line_no), from 1 again in each batch.

    These three columns must order the rows totally and give the same rows whenever `rows`
    is read, and event_timestamp may not be NULL.
    """
    micros = F.unix_micros("event_timestamp")
    finer: list[tuple[str, Column]] = [
        ("_milli", F.floor(micros / 1000)),
        ("_micro", micros),
        ("_file", F.col("log_file")),
        ("_lines", F.floor(F.col("line_no") / LINE_BLOCK)),
    ]
    batch = [batch_col] if batch_col else []
    keys = [*batch, "_minute"]
    keyed = rows.withColumn("_minute", F.floor(micros / 60_000_000))
    slots = keyed.groupBy(*keys).agg(F.count("*").alias("_n"))
    offsets = _offsets(slots, batch, keys)
    while finer and (offsets.agg(F.max("_n")).first()[0] or 0) > crowded_rows:
        # Slots with too many rows are counted again by the next, finer column.
        name, finer_slot = finer.pop(0)
        known = offsets.select(*[F.col(f"{k}_of").alias(k) for k in keys], "_n")
        crowded = offsets.where(F.col("_n") > crowded_rows).select(*[f"{k}_of" for k in keys], F.lit(True).alias("_open"))
        marked = join_checked(keyed, crowded, _same(keys), "left").drop(*[f"{k}_of" for k in keys])
        keyed = marked.withColumn(name, F.when(F.col("_open"), finer_slot)).drop("_open")
        keys.append(name)
        divided = keyed.where(F.col(name).isNotNull()).groupBy(*keys).agg(F.count("*").alias("_n"))
        slots = known.where(F.col("_n") <= crowded_rows).unionByName(divided, allowMissingColumns=True)
        offsets = _offsets(slots, batch, keys)

    inside = Window.partitionBy(*keys).orderBy("event_timestamp", "log_file", "line_no")
    placed = join_checked(keyed.withColumn("_place", F.row_number().over(inside)), offsets, _same(keys))
    return placed.withColumn(out_col, F.col("_before") + F.col("_place")).select(*rows.columns, out_col)


def _offsets(slots: DataFrame, batch: list[str], keys: list[str]) -> DataFrame:
    """Rows before each slot of its batch. There is one slot per minute, and per part of a divided one."""
    earlier = Window.partitionBy(*batch).orderBy(*keys[len(batch) :]).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    return written(slots.select(*[F.col(k).alias(f"{k}_of") for k in keys], "_n", before), "time-offsets")
