"""How far the word use of each source of a language lies from the other sources, and in which terms.

Every kept term of a language gets a number, and a source's counts become a segment tree over
these numbers. Nodes are hash-consed: a node is known by its two children, so stretches with
identical counts are one node, in whichever source or place they occur. Two sources are then
compared by walking both trees together from the top. Equal pairs of nodes met on one level
are merged and remember how often they were met, so each is priced once.

Trees are cut into blocks of terms. Spark counts the terms, deals the blocks to tasks and adds
up their prices, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.words import sliced
from starforge.operators.numbering import number_rows

# Terms of a block; a power of two.
BLOCK_TERMS = 1024
# Counted terms a task holds before it passes them on.
HELD_TERMS = 300_000
# Shares are whole numbers of this fraction, each count raised by SMOOTHING.
UNIT = 1_000_000_000
SMOOTHING = 5

# A-Z in lower case; every other ASCII character but a-z separates terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents that hold the term."""

    def rows(counts: dict, holders: dict) -> pd.DataFrame:
        found = [(*group, term.decode(), n, holders[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        return pd.DataFrame(found, columns=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in sliced(batches):
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                terms = text.encode().translate(_LETTERS).split()
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield rows(counts, holders)
                counts.clear()
                holders.clear()
        yield rows(counts, holders)

    parts = docs.mapInPandas(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    below = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, below)


def tree_levels(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The root of each row's segment tree, and each level's nodes as pairs of nodes one level down.

    `counts` has one row per tree and a power of two of columns. The last level comes first.
    """
    nodes, levels = counts, []
    while nodes.shape[1] > 1:
        pairs = nodes[:, 0::2].astype(np.int64) << 32 | nodes[:, 1::2]
        known, nodes = np.unique(pairs, return_inverse=True)
        nodes = nodes.reshape(pairs.shape)
        levels.append(np.stack([known >> 32, known & 0xFFFFFFFF], axis=1))
    return nodes[:, 0], levels[::-1]


def _distances(roots: np.ndarray, levels: list[np.ndarray], prices: np.ndarray, one: int) -> np.ndarray:
    """Summed price differences between tree `one` and each later tree. `prices` has a row per tree, a column per leaf."""
    other = np.arange(one + 1, len(roots))
    mine, theirs, times = np.full(len(other), roots[one]), roots[one + 1 :], np.ones(len(other), dtype=np.int64)
    for children in levels:
        other, times = np.tile(other, 2), np.tile(times, 2)
        mine, theirs = children[mine].T.ravel(), children[theirs].T.ravel()
        # Equal pairs of nodes are priced once, as often as they were met.
        order = np.lexsort((theirs, mine, other))
        other, mine, theirs, times = other[order], mine[order], theirs[order], times[order]
        new = np.append(True, (np.diff(other) != 0) | (np.diff(mine) != 0) | (np.diff(theirs) != 0))
        other, mine, theirs, times = other[new], mine[new], theirs[new], np.add.reduceat(times, np.flatnonzero(new))
    total = np.zeros(len(roots), dtype=np.int64)
    np.add.at(total, other, times * np.abs(prices[one, mine] - prices[other, theirs]))
    return total[one + 1 :]


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """(lang, source, item, value): the distance of each pair of sources over one block of terms.

    Rows with a place hold a source's count and share of a term. The row without one tells the
    share of terms that the source lacks, and how many terms the block has.
    """
    without = rows["place"].isna()
    sources, lacking, width = (rows.loc[without, c].to_numpy() for c in ("source", "share", "n"))
    found = rows[~without]
    tree = pd.Index(sources).get_indexer(found["source"])
    # Leaves are the distinct counts; 0 is a term the source lacks, 1 a place beyond the last term.
    known, leaf = np.unique(found["n"].to_numpy(), return_inverse=True)
    leaves = np.zeros((len(sources), BLOCK_TERMS), dtype=np.int64)
    leaves[:, width[0] :] = 1
    leaves[tree, found["place"].to_numpy(dtype=np.int64)] = leaf + 2
    prices = np.zeros((len(sources), len(known) + 2), dtype=np.int64)
    prices[:, 0] = lacking
    prices[tree, leaf + 2] = found["share"]
    roots, levels = tree_levels(leaves)
    parts = [
        pd.DataFrame({"source": sources[i], "item": sources[i + 1 :], "value": _distances(roots, levels, prices, i)})
        for i in range(len(sources) - 1)
    ]
    if not parts:
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
    return pd.concat(parts).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    `docs` needs text, lang and source; other columns are ignored, and NULLs count as ''. Terms
    are runs of letters A-Z, lower-cased, and non-ASCII characters. A language keeps the terms
    that at least `least_docs` of its documents hold. A term's share in a group of documents is
    its smoothed part of the group's kept terms, in billionths. Part `pair` sums the differences
    in share to each other source. Part `term` lists the `top_terms` terms that the source uses
    most above the language's own share. Ranks go by falling value, then by item.
    Repeated rows count as often as they occur; an empty table gives an empty result.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(_term_counts(read), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    numbered = number_rows(kept.select("lang", "term", "lang_n"), ["lang", "term"], "id")
    placed = numbered.withColumn("block", F.floor(F.col("id") / BLOCK_TERMS)).withColumn("place", F.col("id") % BLOCK_TERMS)
    # A block may hold the end of one language and the begin of the next; places start anew with each.
    blocks = stored(
        placed.groupBy("lang", "block").agg(F.min("place").alias("first"), F.count("*").alias("width"), F.sum("lang_n").alias("lang_n")),
        "term-blocks",
    )
    langs = blocks.groupBy("lang").agg(F.sum("width").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = stored(counts.drop("docs").join(placed.drop("id"), ["lang", "term"]), "kept-term-counts")
    groups = read.select("lang", "source").distinct()
    totals = stored(
        groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"]),
        "source-totals",
    )

    shares = stored(
        used.join(totals, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            "block",
            "place",
            "n",
            _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        ),
        "term-shares",
    )
    lacking = totals.join(blocks, "lang").select(
        "lang",
        "source",
        "block",
        F.lit(None).cast("long").alias("place"),
        F.col("width").alias("n"),
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"),
    )
    held = shares.join(blocks.select("lang", "block", "first"), ["lang", "block"]).select(
        "lang", "source", "block", (F.col("place") - F.col("first")).alias("place"), "n", "share"
    )
    distances = (
        held.unionByName(lacking)
        .groupBy("lang", "block")
        .applyInPandas(_compare_block, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    both = distances.unionByName(distances.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = others.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    # The limit on ranks reaches the sort before the shuffle, so a source's terms need not meet.
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
