"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes: principal axes first,
then alternating steps that bring the rotated data close to its signs. Vectors with a high
cosine get codes that differ in few bits, so at least one slice of the code is equal or
differs in one bit. Slices are the keys of several tables, and vectors that meet in a table
with codes close enough become neighbours. The groups that these neighbours form are then
compared on the original vectors, in blocks.

Equal vectors are one class with a count, so thousands of copies cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.operators.components import connected_components

# Code bits, cut into slices twice: neighbouring bits, and every fourth bit.
BITS = 64
SLICES = 4
# Codes further apart than this share of their bits are no neighbours. A cosine of 0.93 is
# an angle of 21.6 degrees, on average 12 per cent of the bits.
MOST_DIFFERENT = 0.33
# Vectors of one group in a block; a task compares two blocks.
GROUP_BLOCK = 1000


def learn_rotation(x: np.ndarray, rounds: int = 30, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) from unit vectors `x`: codes are the signs of (v - centre) @ projection."""
    centre = x.mean(axis=0)
    _, _, axes = np.linalg.svd(x - centre, full_matrices=False)
    axes = axes[:BITS].T
    data = (x - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(data.shape[1],) * 2))[0]
    for _ in range(rounds):
        signs = np.where(data @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ data)
        rotation = (left @ right).T
    return centre, axes @ rotation


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if vector is None or not len(vector):
        return None
    v = np.array(vector, dtype=np.float64)
    top = np.abs(v).max()
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top
    return v / np.linalg.norm(v)


def _classes(vectors: DataFrame) -> DataFrame:
    """(label, vec_id, copies, embedding, same): one row per distinct usable vector of a label."""

    @F.pandas_udf("boolean")
    def usable(x: pd.Series) -> pd.Series:
        return x.map(lambda v: _unit(v) is not None).astype(bool)

    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and label is not null and size(embedding) > 0"
    )
    return rows.where(usable("embedding")).withColumn("same", F.sha2(F.to_json("embedding"), 256))


def embedding_duplicates(vectors: DataFrame, least_cosine: float = 0.93, sample_rows: int = 10_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of `vectors`.

    `vectors` needs vec_id (a unique integer), label and embedding; other columns are ignored.
    Two vectors with the same label and length are linked if their cosine is at least
    `least_cosine`. component_id is the smallest vec_id reachable over links, and only that
    vector is kept. Vectors that are NULL, empty or zero, or that hold NULL or non-finite
    numbers, and those with a NULL label link with nothing and are kept. The rotation of each
    vector length is learned from its share of at most `sample_rows` distinct vectors, picked
    by a hash; every vector is indexed. A link is missed only if all slices of the two codes
    differ in several bits: about 1.2 per cent of isolated pairs at a cosine of 0.93, and 0.3
    per cent at 0.95.
    """
    usable = stored(_classes(vectors), "usable-vectors")
    classes = stored(
        usable.groupBy("label", "same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes"
    )
    chosen = usable.join(classes.select("id", "copies"), F.col("vec_id") == F.col("id")).select("id", "label", "copies", "embedding")
    picked = chosen.orderBy(F.xxhash64("id")).limit(sample_rows).select("embedding").toPandas()["embedding"]
    samples: dict[int, list[np.ndarray]] = {}
    for vector in picked:
        samples.setdefault(len(vector), []).append(_unit(vector))
    rotations = {n: learn_rotation(np.array(x)) for n, x in samples.items()}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = []
            for vector in batch["embedding"]:
                # Lengths outside the sample are rare: their vectors meet in one bucket.
                signs = np.zeros(1, dtype=bool)
                if len(vector) in rotations:
                    centre, projection = rotations[len(vector)]
                    signs = (_unit(vector) - centre) @ projection >= 0
                codes.append(np.packbits(np.pad(signs, (0, BITS - len(signs)))).view(">i8")[0])
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "dims": batch["embedding"].map(len), "code": codes})

    kind = vectors.schema["label"].dataType.simpleString()
    codes = stored(chosen.select("id", "label", "embedding").mapInPandas(encode, f"id long, label {kind}, dims int, code long"), "vector-codes")
    groups = connected_components(_neighbours(codes)).select(F.col("node").alias("id"), F.col("component").alias("group"))

    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    members = (
        chosen.join(groups, "id")
        .join(blocks, "group")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "embedding")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.array([_unit(v) for v in rows["embedding"]])
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        linked = x @ x.T >= least_cosine
        np.fill_diagonal(linked, False)
        if len(np.unique(block)) > 1:
            linked &= block[:, None] != block[None, :]
        hub = ids.copy()
        while True:  # the smallest id reachable within these rows
            lower = np.minimum(hub, np.where(linked, hub[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == hub).all():
                break
            hub = lower
        return pd.DataFrame({"id": ids, "links": linked @ copies, "hub": hub})

    compared = stored(members.groupBy("group", "i", "j").applyInPandas(compare, "id long, links long, hub long"), "vector-links")
    components = connected_components(compared.where("links > 0").select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    found = (
        classes.join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("label").alias("_label"),
            F.col("same").alias("_same"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = usable.select(F.col("vec_id").alias("_id"), "label", "same").join(
        found, (F.col("label") == F.col("_label")) & (F.col("same") == F.col("_same"))
    )
    return vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"),
    )


def _neighbours(codes: DataFrame) -> DataFrame:
    """(src, dst): codes of one label that meet in a table and differ in few bits."""
    width = BITS // SLICES

    def sliced(code: F.Column) -> list[F.Column]:
        near = [F.shiftrightunsigned(code, width * i).bitwiseAND(2**width - 1) for i in range(SLICES)]
        spread = [sum((F.shiftrightunsigned(code, SLICES * b + i).bitwiseAND(1) * 2**b for b in range(width)), F.lit(0)) for i in range(SLICES)]
        return near + spread

    homes = codes.select("id", "label", "dims", "code", F.posexplode(F.array(*sliced(F.col("code")))).alias("slice", "value"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(2**b).cast("long") for b in range(width)])
    probes = homes.withColumn("flip", F.explode(flips)).select(
        F.col("id").alias("dst"), "label", "dims", F.col("code").alias("other"), "slice", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    )
    bits = F.least(F.col("dims"), F.lit(BITS))
    return (
        # Probes are many times larger than the stored codes, from which their size is estimated.
        homes.join(probes.hint("merge"), ["label", "dims", "slice", "value"])
        .where((F.col("id") < F.col("dst")) & (F.bit_count(F.col("code").bitwiseXOR(F.col("other"))) <= F.ceil(bits * MOST_DIFFERENT)))
        .select(F.col("id").alias("src"), "dst")
        .distinct()
    )
