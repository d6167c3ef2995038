"""Near-duplicate documents by min-max hashing of word shingles.

Each document becomes the set of its distinct word shingles. Under every hash function
both the smallest and the largest value over the set are kept, so one evaluation gives
two signature entries. Groups of four entries form bands; two documents that agree in a
band are compared. A pair at the similarity threshold shares no band with a probability
of about one in ten million.

Documents with equal sets are first reduced to one representative. Within a band's
bucket all members are compared with one pivot, which links a large group of copies
without forming its pairs. Members that remain in different components after that are
grouped by their rarest shingles and compared within these groups. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.storage import row_key, stored, without
from starforge.llm.words import mixed, random_numbers, sequence_hashes, sliced, word_hashes
from starforge.operators.components import connected_components
from starforge.operators.joins import join_checked

BANDS = 30
ENTRIES_PER_BAND = 4
HASH_FUNCTIONS = BANDS * ENTRIES_PER_BAND // 2
# Shingles hashed at once for one document's signature.
SHINGLE_BLOCK = 2048
# Documents of one family in a block; a task compares two blocks.
FAMILY_BLOCK = 1000


def shingle_sets(texts: list[str | None], words_per_shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. Shorter texts are one shingle; no words, none."""
    words, begins = word_hashes(texts, fold_case=True)
    shingles = sequence_hashes(words, words_per_shingle, seed=2)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        n = b - a
        if n >= words_per_shingle:
            yield np.unique(shingles[a : b - words_per_shingle + 1])
        else:
            yield sequence_hashes(words[a:b], n, seed=3 + n) if n else np.zeros(0, dtype=np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the smallest and largest values under each hash function."""
    low = np.full(HASH_FUNCTIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(HASH_FUNCTIONS, dtype=np.uint64)
    flips = random_numbers(HASH_FUNCTIONS, 10)[:, None]
    factors = random_numbers(HASH_FUNCTIONS, 11)[:, None] | np.uint64(1)
    for i in range(0, len(shingles), SHINGLE_BLOCK):
        values = (shingles[None, i : i + SHINGLE_BLOCK] ^ flips) * factors
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    # A band joins two minima with two maxima of other functions.
    entries = np.hstack([low.reshape(BANDS, 2), np.roll(high, HASH_FUNCTIONS // 2).reshape(BANDS, 2)])
    return mixed((mixed(entries) * (random_numbers(ENTRIES_PER_BAND, 12) | np.uint64(1))).sum(axis=1) + random_numbers(BANDS, 13))


def _sketches(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            sets = list(shingle_sets(batch["text"].tolist(), words_per_shingle))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": [band_keys(s).view(np.int64) if len(s) else None for s in sets],
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_shingles long, set_id binary, bands array<long>")


def _full_sets(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"].tolist(), words_per_shingle)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose sets overlap by at least `percent` per cent of their union."""
    first = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("s"))
    second = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("d"))
    both = pairs.join(second, "dst").join(first, "src")
    shared = F.size(F.array_intersect("s", "d"))
    return both.where(shared * 100 >= (F.size("s") + F.size("d") - shared) * percent).select("src", "dst")


def _families(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(member, component, family): members of different families cannot reach the threshold.

    Sort every set by how rare its shingles are among the members. Two sets that overlap
    enough then share one of the first few, so a family is what these connect. Passages
    that very many documents quote come last and connect nothing.
    """
    shingles = members.join(sets, members["member"] == sets["doc_id"]).select("member", "n", F.explode("shingles").alias("s"))
    uses = shingles.groupBy("s").agg(F.count("*").alias("uses")).where("uses > 1")
    first = (
        shingles.join(uses, "s", "left")
        .withColumn("uses", F.coalesce("uses", F.lit(1)))
        .withColumn("place", F.row_number().over(Window.partitionBy("member").orderBy("uses", "s")))
        .where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("uses") > 1))
    )
    hubs = first.groupBy("s").agg(F.min("member").alias("dst"))
    edges = first.select("s", F.col("member").alias("src")).join(hubs, "s").select("src", "dst").distinct()
    families = connected_components(edges).select(F.col("node").alias("member"), F.col("component").alias("family"))
    return members.join(families, "member").select("member", "component", "family")


def _links_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) for members of different components that reach the threshold.

    Each family is compared in blocks of documents, every pair of blocks in a task of its
    own. A document reports one link per component it reaches, so the output stays small.
    """
    families = _families(members, sets, percent)
    mixed_families = (
        families.groupBy("family")
        .agg((F.min("component") < F.max("component")).alias("open"), F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks"))
        .where("open")
    )
    own = F.pmod(F.xxhash64("member"), F.col("blocks"))
    pairs = (
        families.join(mixed_families, "family")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("member", "component", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(sets, F.col("member") == sets["doc_id"])
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        member, component, block = (rows[c].to_numpy() for c in ("member", "component", "block"))
        sizes = rows["shingles"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(rows)), sizes)
        _, token = np.unique(np.concatenate(rows["shingles"].tolist()), return_inverse=True)
        order = np.argsort(token, kind="stable")
        holders, limits = owner[order], np.append(0, np.cumsum(np.bincount(token)))
        begins = np.append(0, np.cumsum(sizes))
        crossing = len(np.unique(block)) > 1
        found: list[tuple[int, int]] = []
        # The largest component needs no turn of its own: all others are compared with it.
        names, counts = np.unique(component, return_counts=True)
        for x in np.flatnonzero(component != names[counts.argmax()]):
            mine = token[begins[x] : begins[x + 1]]
            shared = np.bincount(
                np.concatenate([holders[limits[t] : limits[t + 1]] for t in mine]), minlength=len(rows)
            )
            near = (shared * 100 >= (sizes[x] + sizes - shared) * percent) & (component != component[x])
            if crossing:
                near &= block != block[x]
            at = np.flatnonzero(near)
            _, one = np.unique(component[at], return_index=True)
            found += [(member[x], member[z]) for z in at[one]]
        return pd.DataFrame(found, columns=["src", "dst"]).astype({"src": "int64", "dst": "int64"})

    return pairs.groupBy("family", "i", "j").applyInPandas(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of `docs`.

    `docs` needs doc_id (a unique integer) and text; other columns are ignored. Two documents are linked if
    their shingle sets overlap by at least `percent` per cent of their union. component_id
    is the smallest doc_id reachable over links, and only that document is kept. Words are
    split at ASCII white space and A-Z are lower-cased. Documents without words link with
    nothing and are kept, as are rows with a NULL doc_id.
    """
    if not isinstance(docs.schema["doc_id"].dataType, T.IntegralType):
        raise TypeError("doc_id must be an integer")
    sketches = stored(_sketches(docs, words_per_shingle), "min-max-sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    sets_seen = usable.groupBy("set_id").agg(F.min("doc_id").alias("same_as"))
    # The representative's own row carries the bands, so they are not aggregated.
    chosen = usable.join(sets_seen, "set_id").where("doc_id = same_as").dropDuplicates(["doc_id"])
    keyed = chosen.select(F.col("doc_id").alias("member"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    pivots = keyed.groupBy("bucket").agg(F.min("member").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    buckets = stored(keyed.join(pivots.select("bucket", "pivot"), "bucket"), "shared-bands")

    wanted = buckets.select(F.col("member").alias("wanted")).distinct()
    texts = join_checked(docs.select("doc_id", "text"), wanted, lambda a, b: a["doc_id"] == b["wanted"], "left_semi")
    sets = stored(_full_sets(texts, words_per_shingle).dropDuplicates(["doc_id"]), "shingle-sets")

    sizes = buckets.select(F.col("member").alias("pivot"), F.col("n").alias("pivot_n")).distinct()
    near_in_size = (F.least("n", "pivot_n") * 100) >= (F.greatest("n", "pivot_n") * percent)
    pairs = (
        buckets.where("member <> pivot").select("pivot", "member", "n").distinct().join(sizes, "pivot").where(near_in_size)
    ).select(F.col("pivot").alias("src"), F.col("member").alias("dst"))
    links = stored(_confirmed(pairs, sets, percent), "near-links")
    components = connected_components(links)

    members = buckets.drop("pivot").join(components.withColumnRenamed("node", "member"), "member", "left").withColumn(
        "component", F.coalesce("component", "member")
    )
    split = members.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("split")).where("split")
    apart = stored(members.join(split, "bucket").select("member", "n", "component").distinct(), "unlinked-members")
    rest = stored(_links_between_components(apart, sets, percent), "near-links")
    components = connected_components(links.unionByName(rest))

    joined = components.withColumnRenamed("node", "same_as")
    grouped = sets_seen.join(joined, "same_as", "left").select("set_id", F.coalesce("component", "same_as").alias("component_id"))
    return sketches.join(grouped, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of `docs` per group of near-duplicates, with the columns of `docs`.

    Rows are told apart by id and text together, so shared and missing ids do no harm. Which
    row of a group stays depends on a hash of both. Rows with equal id and text count as one;
    other documents without words all stay.
    """
    rows = docs.select(row_key(docs).alias("doc_id"), "text")
    marked = near_duplicates(rows, words_per_shingle, percent)
    found = marked.groupBy(F.col("doc_id").alias("key")).agg(F.first("kept").alias("spare"), F.count("*").alias("n"))
    return without(docs, found.where("not spare or n > 1").select("key", "spare"))
