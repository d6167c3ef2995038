"""Mix documents of several sources to target sizes, by hash thresholds.

Each source gets a share of the mix. A share above the source's own size is met by
taking every document once and some of them twice. Which ones is decided by a hash of
the document id: those below the source's threshold. The threshold is found without
sorting. A histogram sums sizes by source and leading hash bits; the bucket in which
the running sum crosses the budget is split by the next bits, and so on until it holds
a single hash value. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.operators.joins import join_checked

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

HASH_BITS = 60
BITS_PER_ROUND = 10
# Source tables up to this many rows are broadcast.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code-point order, NULL last, weigh `weights`, repeated as needed, and
    divide `share` times the total size. A target stops at `max_repeats` times its
    source's size and the excess is divided again among the others. All targets are then
    min(limit, weight * level) for one common level, which running sums over the sources
    sorted by limit / weight give directly. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source",
        "source_size",
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"),
        F.get(weight, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))).alias("weight"),
    )
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = rest / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return weighed.withColumn("level", level).select(
        "source",
        "source_size",
        F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)


def _rows(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", words.alias("size"), _hash().alias("h")), "document-sizes")


def source_thresholds(rows: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """(of, source_size, target, repeats, threshold) per source from rows (source, size, h).

    The mix takes each document `repeats` times, and once more if its hash is below
    `threshold`.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "source-targets")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = targets.withColumn("repeats", repeats).select(
        F.col("source").alias("of"),
        "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("missing"),
        F.lit(0).cast("long").alias("bucket"),
        F.lit(True).alias("open"),
    )
    for shift in range(HASH_BITS - BITS_PER_ROUND, -1, -BITS_PER_ROUND):
        state = stored(_refine(rows, state, shift), "mix-thresholds")
        if state.where("open").isEmpty():
            break
    return state.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "of", "source_size", "target", "repeats", F.col("bucket").alias("threshold")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """(doc_id, size, source_size, target, taken), one row per row of `docs`.

    `docs` needs doc_id, source and text; other columns are ignored. `size` is the number
    of words, 0 for a NULL text. `taken` is size times the number of times the mix takes
    the document, at most `max_repeats` rounded up. A NULL source is a source of its own.
    Rows that share a doc_id and source are taken together. Reruns take the same documents.
    Each source's taken words differ from its target by at most half of one document.
    """
    rows = _rows(docs)
    found = source_thresholds(rows, weights, share, max_repeats)
    joined = join_checked(rows, found, lambda a, b: a["source"].eqNullSafe(b["of"]), max_rows=BROADCAST_SOURCES)
    times = F.col("repeats") + (F.col("h") < F.col("threshold")).cast("int")
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken"))


def take_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it, with the columns of `docs`.

    Texts stay where they are: only the thresholds, one row per source, are joined.
    """
    found = source_thresholds(_rows(docs), weights, share, max_repeats).select("of", "repeats", "threshold")
    columns = [docs[c] for c in docs.columns]
    hashed = F.shiftrightunsigned(F.xxhash64(docs["doc_id"]), 64 - HASH_BITS)
    joined = join_checked(docs, found, lambda a, b: a["source"].eqNullSafe(b["of"]), max_rows=BROADCAST_SOURCES)
    times = found["repeats"] + (hashed < found["threshold"]).cast("int")
    return joined.select(F.explode(F.array_repeat(F.struct(*columns), times.cast("int"))).alias("row")).select("row.*")


def _refine(rows: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """One round: the bucket of `1 << shift` hash values in which each open source's budget runs out.

    A source closes when its boundary bucket holds one hash value. Its `bucket` is then
    the threshold itself: all smaller hashes are taken.
    """
    inside = join_checked(
        rows, state.where("open"), lambda a, b: a["source"].eqNullSafe(b["of"]), max_rows=BROADCAST_SOURCES
    ).where(F.shiftright("h", shift + BITS_PER_ROUND) == F.col("bucket"))
    histogram = inside.groupBy("of", "repeats", "missing", F.shiftright("h", shift).alias("next")).agg(
        F.sum("size").alias("words"), F.min("h").alias("low"), F.max("h").alias("high")
    )
    # At most 2 ** BITS_PER_ROUND rows per source reach this window.
    running = Window.partitionBy("of").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    boundary = (
        histogram.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .where(F.col("before") <= F.col("missing"))
        .groupBy("of", "repeats", "missing")
        .agg(F.max_by(F.struct("next", "before", "words", "low", "high"), "next").alias("b"))
    )
    left = F.col("missing") - F.col("b.before")
    single = F.col("b.low") == F.col("b.high")
    # A bucket that fits whole is the last one of its source: all of it is taken.
    whole = F.col("b.words") <= left
    nearer = left * 2 >= F.col("b.words")
    threshold = F.when(whole | (single & nearer), F.col("b.high") + 1).otherwise(F.col("b.low"))
    return boundary.select(
        "of",
        "repeats",
        F.when(single | whole, F.col("missing")).otherwise(left).alias("missing"),
        F.when(single | whole, threshold).otherwise(F.col("b.next")).alias("bucket"),
        (~(single | whole)).alias("open"),
    ).unionByName(state.where("not open"))

