"""Delete repeated runs of lines, found with a suffix array over line ids.

Every distinct line that occurs more than once gets an id, and each document becomes a
sequence of ids. Prefix doubling sorts the suffixes of all sequences: the rank by the first
2h lines follows from the ranks by the first h lines at a position and h lines further on.
Suffixes whose first lines occur nowhere else leave each round, so later rounds are small.

Suffixes that share the first lines of a run form one interval of the array, within which
the longest common prefix covers that run. The first of them in the corpus stays, and the
run is deleted at the others. Only the shortest runs with enough words that start or end at
a line are compared: overlapping, they add up to the longest repeated ones.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.operators.numbering import number_rows

_WORD = r"[^\x20\x09-\x0D]+"


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows (doc_id, line, words, *by) whose `by` occurs again, with its position in sorted order as `rank`."""
    repeated = rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranks = number_rows(repeated, by, "position")
    return stored(rows.join(ranks, by).select("doc_id", "line", F.col("position").alias("rank")), "suffix-ranks")


def repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, line): the lines (from 0) in runs of at least `min_words` words that also start earlier.

    "Earlier" means in a document with a smaller doc_id, or further up in the same one. Lines
    without words are skipped, so they neither end a run nor belong to it.
    """
    split = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "content"))
    written = split.withColumn("words", F.regexp_count("content", F.lit(_WORD))).where("words > 0")
    in_order = Window.partitionBy("doc_id").orderBy("place")
    lines = stored(
        written.select(
            "doc_id",
            "place",
            F.row_number().over(in_order).alias("line"),
            F.sum("words").over(in_order).alias("until"),
            F.sum("words").over(Window.partitionBy("doc_id")).alias("total"),
            "words",
            F.xxhash64("content").alias("a"),
            F.xxhash64(F.reverse("content")).alias("b"),
        ),
        "line-hashes",
    )
    levels = [_ranked(lines, ["a", "b"])]

    # The shortest runs with enough words from each line on and up to each line. Together they
    # cover every longer run; equal runs have equal lengths. `word` is a place in the document,
    # counted in words: where a line begins, or where a run has to reach.
    before = F.col("until") - F.col("words")
    none = F.lit(None).cast("int")
    begins = lines.select("doc_id", before.alias("word"), F.col("line").alias("holder"), none.alias("line"))
    onward = lines.select("doc_id", (before + min_words - 1).alias("word"), none.alias("holder"), "line", "total").where("word < total").drop("total")
    # A line with enough words of its own is the same run both ways.
    back = lines.where(F.col("words") < min_words).select("doc_id", (F.col("until") - min_words).alias("word"), none.alias("holder"), "line")
    so_far = Window.partitionBy("doc_id").orderBy("word").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (
        begins.unionByName(onward)
        .unionByName(back.where("word >= 0"))
        .withColumn("other", F.max("holder").over(so_far))
        .where("line is not null")
    )
    runs = stored(
        reached.select("doc_id", F.least("line", "other").alias("line"), (F.abs(F.col("other") - F.col("line")) + 1).alias("length")).distinct(),
        "line-runs",
    )
    longest = runs.agg(F.max("length")).first()[0] or 1

    found = []
    step = 1
    while True:
        # Two prefixes of `step` lines cover any run of `step` to `2 * step` lines.
        here = runs.where(F.col("length").between(step, 2 * step - 1))
        found.append(_paired(levels[-1], here, F.col("length") - step))
        step *= 2
        if step > longest:
            break
        doubled = _paired(levels[-1], levels[-1].select("doc_id", "line"), F.lit(step // 2))
        levels.append(_ranked(doubled, ["rank", "further"]))
    runs_found = found[0]
    for more in found[1:]:
        runs_found = runs_found.unionByName(more)
    runs_found = stored(runs_found, "run-prefixes")

    key = ["length", "rank", "further"]
    first = runs_found.groupBy(*key).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = runs_found.join(first, key).where(F.struct("doc_id", "line") != F.col("first"))
    covered = later.select("doc_id", F.explode(F.sequence(F.col("line"), F.col("line") + F.col("length") - 1)).alias("line")).distinct()
    return covered.join(lines, ["doc_id", "line"]).select("doc_id", F.col("place").alias("line"))


def _paired(ranks: DataFrame, starts: DataFrame, distance: Column) -> DataFrame:
    """`starts` with the rank at their line and the rank `distance` lines further on, where both exist."""
    starts = starts if "length" in starts.columns else starts.withColumn("length", F.lit(0))
    here = starts.join(ranks, ["doc_id", "line"]).withColumn("next", F.col("line") + distance)
    there = ranks.select("doc_id", F.col("line").alias("next"), F.col("rank").alias("further"))
    return here.join(there, ["doc_id", "next"]).select("doc_id", "line", "length", "rank", "further")


def remove_repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, n_lines, n_removed, kept_text), one row per row of `docs`.

    `docs` needs doc_id (unique) and text; other columns are ignored. Lines end at line feeds.
    A line goes if `repeated_lines` lists it; the others stay as they are. A NULL text has no
    lines and gives an empty text. Rows with a NULL doc_id stay whole and their lines do not
    count as copies.
    """
    texts = docs.select("doc_id", "text")
    removed = stored(
        repeated_lines(texts, min_words).groupBy("doc_id").agg(F.collect_list("line").alias("removed")), "repeated-lines"
    ).withColumnRenamed("doc_id", "marked")
    lines = F.split("text", "\n")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("removed", i)), "\n")
    )
    # Texts are dealt out by document whatever the size, so the plan is the same at every scale.
    return texts.join(removed.hint("merge"), F.col("doc_id") == F.col("marked"), "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
        F.coalesce(kept, F.lit("")).alias("kept_text"),
    )
