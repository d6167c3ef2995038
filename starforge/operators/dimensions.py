"""Growing insert-only dimensions with stable surrogate ids.

A dimension gains one row per natural key of a batch that it lacks. New ids
continue from the largest stored id without gaps, in the order in which each
new key first appears in the batch. Stored rows never change. NULL is a key:
keys compare null-safely, so the NULL member is found again on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.model import DimensionSpec
from starforge.operators.joins import join_checked
from starforge.operators.numbering import number_rows
from starforge.sources.tables import written

ARRIVAL_ORDER = ("log_file", "line_no")
# Bits of a line number in its file; the file's rank has the bits above them.
LINE_BITS = 40


def null_safe_match(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition: each left column equals its right column, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def _with_place(batch: DataFrame, order_cols=ARRIVAL_ORDER) -> tuple[DataFrame, DataFrame]:
    """Add `_place`, one number that orders the rows as `order_cols` do; also returns the files by `_rank`."""
    file, line = order_cols
    ranks = F.row_number().over(Window.orderBy(file)).cast("long").alias("_rank")
    files = written(batch.select(file).distinct().select(F.col(file).alias("_file"), ranks), "file-ranks")
    ranked = join_checked(batch, files, lambda a, b: a[file].eqNullSafe(b["_file"])).drop("_file")
    return ranked.withColumn("_place", F.shiftleft("_rank", LINE_BITS) + F.col(line)).drop("_rank"), files


def _first_places(rows: DataFrame, keys: tuple[str, ...], files: DataFrame) -> DataFrame:
    # The smallest number is found in a hash table with one entry per key, before anything is shuffled.
    firsts = rows.groupBy(*keys).agg(F.min("_place").alias("_place"))
    found = join_checked(firsts, files, lambda a, b: F.shiftright(a["_place"], LINE_BITS) == b["_rank"])
    return found.select(*keys, F.col("_file").alias("_first_0"), F.pmod("_place", F.lit(2**LINE_BITS)).alias("_first_1"))


def first_seen_keys(batch: DataFrame, keys: tuple[str, ...], order_cols=ARRIVAL_ORDER) -> DataFrame:
    """Distinct key tuples of a batch with the position of their first row.

    `order_cols` are a file name and a line number below 2**40 that is never NULL.
    """
    rows, files = _with_place(batch, order_cols)
    return _first_places(rows, keys, files)


def missing_keys(keys_df: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows of `keys_df` whose key tuple the dimension lacks, compared null-safely."""
    stored = dim.select(*[F.col(k).alias(f"_dim_{k}") for k in spec.keys])
    cond = null_safe_match(keys_df, stored, [(k, f"_dim_{k}") for k in spec.keys])
    return keys_df.join(stored, cond, "left_anti")


def largest_id(dim: DataFrame, spec: DimensionSpec) -> int:
    """The largest stored surrogate id, 0 for an empty dimension."""
    top = dim.agg(F.max(spec.id_col)).first()[0]
    return int(top) if top is not None else 0


def largest_ids(dims: dict[DimensionSpec, DataFrame]) -> dict[str, int]:
    """The largest stored id of several dimensions, in one job."""
    parts = [dims[s].select(F.lit(s.name).alias("d"), F.col(s.id_col).cast("bigint").alias("i")) for s in dims]
    tops = {r["d"]: r["top"] for r in reduce(lambda a, b: a.unionByName(b), parts).groupBy("d").agg(F.max("i").alias("top")).collect()}
    return {s.name: int(tops.get(s.name) or 0) for s in dims}


def new_dimension_rows(
    batch: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    *,
    order_cols=ARRIVAL_ORDER,
    work_dir: str | None = None,
) -> DataFrame:
    """The rows a batch adds to a dimension: (id, keys), ids continuing from the largest."""
    seen = first_seen_keys(batch, spec.keys, order_cols)
    missing = missing_keys(seen, dim, spec)
    order = [f"_first_{i}" for i in range(len(order_cols))]
    numbered = number_rows(
        missing, order_by=order, out_col=spec.id_col, offset=largest_id(dim, spec), work_dir=work_dir
    )
    return numbered.select(F.col(spec.id_col).cast("bigint"), *spec.keys)


def numbered_new_keys(
    batch: DataFrame,
    dims: dict[DimensionSpec, DataFrame],
    *,
    work_dir: str | None = None,
) -> DataFrame:
    """(dimension, id, key, log_file, line_no): the keys that several single-key dimensions lack.

    The batch's keys are stacked as (dimension, key) pairs, reduced to their
    first row, compared with all stored keys in one anti join and numbered in
    one grouped numbering; each dimension's ids continue from its own largest
    stored id. log_file and line_no name the key's first row.
    """
    specs = list(dims)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(s.name).alias("d"), F.col(s.keys[0]).cast("string").alias("k")) for s in specs])
    )
    placed, files = _with_place(batch)
    stacked = placed.select("_place", pairs.alias("_p")).select("_place", "_p.d", "_p.k")
    seen = _first_places(stacked, ("d", "k"), files).toDF("d", "k", *ARRIVAL_ORDER)
    stored = reduce(
        lambda a, b: a.unionByName(b),
        [dims[s].select(F.lit(s.name).alias("_sd"), F.col(s.keys[0]).cast("string").alias("_sk")) for s in specs],
    )
    missing = seen.join(stored, (seen["d"] == stored["_sd"]) & seen["k"].eqNullSafe(stored["_sk"]), "left_anti")
    tops = largest_ids(dims)
    numbered = number_rows(missing, order_by=list(ARRIVAL_ORDER), out_col="_pos", group_by=["d"], work_dir=work_dir)
    offset = F.lit(0)
    for name, top in tops.items():
        offset = F.when(F.col("d") == name, F.lit(top)).otherwise(offset)
    return numbered.select(
        F.col("d").alias("dimension"), (F.col("_pos") + offset).cast("bigint").alias("id"), F.col("k").alias("key"), *ARRIVAL_ORDER
    )


def new_rows_of_dimensions(
    batch: DataFrame, dims: dict[DimensionSpec, DataFrame], *, work_dir: str | None = None
) -> dict[str, DataFrame]:
    """The rows a batch adds to several single-key dimensions, from one pass over the batch."""
    new = numbered_new_keys(batch, dims, work_dir=work_dir)
    return {
        s.name: new.where(F.col("dimension") == s.name).select(F.col("id").alias(s.id_col), F.col("key").alias(s.keys[0]))
        for s in dims
    }
