"""Resolving natural keys to surrogate ids, with skew handling.

A lookup is a null-safe left join: every row is kept, and a key the dimension
lacks gives a NULL id. A dimension of checked small size is broadcast. A large
dimension is joined by shuffle, and keys that carry a large share of the rows
(the NULL "no study" key, a service account) would otherwise send that share to
one task; those hot keys are salted: their rows are spread over several salt
values and only their (few) dimension rows are copied once per salt value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.model import DimensionSpec

# A dimension up to this many rows is broadcast to every task.
BROADCAST_DIM_ROWS = 2_000_000
# A key is hot when it carries at least this share of the sampled rows.
HOT_KEY_SHARE = 0.005
# Rows sampled to find hot keys; the sample is aggregated on the executors.
HOT_KEY_SAMPLE_ROWS = 2_000_000
# Salt values a hot key's rows are spread over.
SALT_BUCKETS = 32


def hot_keys(df: DataFrame, columns: list[str], share: float = HOT_KEY_SHARE) -> dict[str, list]:
    """Values of each column that carry at least `share` of the rows, NULL included.

    At most 1/share values per column can qualify, so the result is bounded.
    """
    total = df.count()
    if total == 0:
        return {c: [] for c in columns}
    sample = df if total <= HOT_KEY_SAMPLE_ROWS else df.sample(HOT_KEY_SAMPLE_ROWS / total, seed=17)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    )
    counts = sample.select(pairs.alias("p")).groupBy("p.c", "p.v").count()
    sampled = sample.count() if sample is not df else total
    rows = counts.where(F.col("count") >= F.lit(max(1.0, share * sampled))).collect()
    found: dict[str, list] = {c: [] for c in columns}
    for row in rows:
        found[row["c"]].append(row["v"])
    return found


def hot_key_tuples(df: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE) -> list[tuple]:
    """Key tuples that carry at least `share` of the rows, NULL parts included (at most 1/share)."""
    total = df.count()
    if total == 0:
        return []
    sample = df if total <= HOT_KEY_SAMPLE_ROWS else df.sample(HOT_KEY_SAMPLE_ROWS / total, seed=17)
    sampled = sample.count() if sample is not df else total
    counts = sample.groupBy(*keys).count().where(F.col("count") >= F.lit(max(1.0, share * sampled)))
    return [tuple(r[k] for k in keys) for r in counts.collect()]


def _flag_hot(df: DataFrame, cols: list[str], hot: list[tuple], flag: str) -> DataFrame:
    # The hot tuples are at most 1/HOT_KEY_SHARE rows, so they are broadcast.
    spark = df.sparkSession
    names = [f"_hk_{i}" for i in range(len(cols))]
    table = spark.createDataFrame(hot, ", ".join(f"{n} string" for n in names)).withColumn(flag, F.lit(True))
    cond = None
    for c, n in zip(cols, names):
        term = df[c].eqNullSafe(table[n])
        cond = term if cond is None else cond & term
    return df.join(F.broadcast(table), cond, "left").drop(*names)


def _is_hot(col: F.Column, values: list) -> F.Column:
    plain = [v for v in values if v is not None]
    cond = col.isin(plain) if plain else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return F.coalesce(cond, F.lit(False))


def lookup_id(
    df: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    *,
    keys: tuple[str, ...] | None = None,
    hot: list | None = None,
    salt_from: list[str] | None = None,
    dim_rows: int | None = None,
) -> DataFrame:
    """Add `spec.id_col` to `df` by a null-safe left join on the dimension's keys.

    `keys` names the columns of `df` that hold the natural key (default: the
    spec's key names). `hot` lists hot values of a single-column key (or hot
    tuples of a composite key), and `salt_from` the columns whose hash spreads
    a hot key's rows.
    """
    keys = tuple(keys or spec.keys)
    # A stored dimension may repeat a natural key; the smallest id wins, so a
    # lookup never multiplies rows.
    side = dim.groupBy(*[F.col(k).alias(f"_lk_{i}") for i, k in enumerate(spec.keys)]).agg(
        F.min(F.col(spec.id_col)).cast("bigint").alias(spec.id_col)
    )
    if dim_rows is None:
        dim_rows = side.count()
    cond = None
    for i, k in enumerate(keys):
        term = df[k].eqNullSafe(F.col(f"_lk_{i}"))
        cond = term if cond is None else cond & term
    drop = [f"_lk_{i}" for i in range(len(keys))]

    if dim_rows <= BROADCAST_DIM_ROWS:
        return df.join(F.broadcast(side), cond, "left").drop(*drop)

    if not hot or not salt_from:
        return df.join(side, cond, "left").drop(*drop)

    if len(keys) > 1:
        # Composite keys: hot tuples are flagged by a join with the (bounded)
        # list of hot tuples, then salted like single keys.
        rows = _flag_hot(df, list(keys), hot, "_lk_rhot")
        dims = _flag_hot(side, drop, hot, "_lk_dhot")
        salt = F.when(
            F.col("_lk_rhot").isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(SALT_BUCKETS))
        ).otherwise(F.lit(0))
        rows = rows.withColumn("_lk_salt", salt).drop("_lk_rhot")
        copies = F.when(F.col("_lk_dhot").isNotNull(), F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).otherwise(
            F.array(F.lit(0))
        )
        dims = dims.withColumn("_lk_dsalt", F.explode(copies)).drop("_lk_dhot")
        cond = None
        for i, k in enumerate(keys):
            term = rows[k].eqNullSafe(dims[f"_lk_{i}"])
            cond = term if cond is None else cond & term
        cond = cond & (F.col("_lk_salt") == F.col("_lk_dsalt"))
        return rows.join(dims, cond, "left").drop(*drop, "_lk_salt", "_lk_dsalt")

    key = keys[0]
    salt = F.when(
        _is_hot(F.col(key), hot), F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(SALT_BUCKETS))
    ).otherwise(F.lit(0))
    salted_rows = df.withColumn("_lk_salt", salt)
    copies = F.when(_is_hot(F.col("_lk_0"), hot), F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_dim = side.withColumn("_lk_dsalt", F.explode(copies))
    cond = salted_rows[key].eqNullSafe(salted_dim["_lk_0"]) & (F.col("_lk_salt") == F.col("_lk_dsalt"))
    return salted_rows.join(salted_dim, cond, "left").drop(*drop, "_lk_salt", "_lk_dsalt")
