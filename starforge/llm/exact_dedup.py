"""Exact de-duplication of texts by merging digest runs along a tree.

Every document falls into one of `fan_in ** levels` runs by its id. A run holds one
entry per distinct text: its digest, the number of copies and the id to keep. Each
round merges `fan_in` neighbouring runs into one, until a single run is left. The
decision then travels down the same tree to the documents.

A text copied into a third of all rows is therefore reduced run by run: no task ever
sees more than the copies within one run plus `fan_in` entries. Only digests move
between tasks, never texts. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import session
from starforge.llm.storage import stored, without

# Two texts count as one when digest, second hash and length all agree.
_TEXT = ["digest", "second_hash", "octets"]


def mark_copies(docs: DataFrame, keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. A NULL text counts as
    empty. Of equal texts the row with the smallest (or `keep="largest"`) doc_id stays.
    A NULL doc_id stays only if no copy has an id. Rows that repeat the kept doc_id are
    all marked as kept. An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    levels = 1
    while fan_in**levels < session.shuffle_partitions(docs.sparkSession):
        levels += 1

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.xxhash64(text).alias("second_hash"),
            F.octet_length(text).alias("octets"),
            F.pmod(F.xxhash64("doc_id"), F.lit(fan_in**levels)).alias("run"),
        ),
        "text-digests",
    )

    runs = [rows.groupBy("run", *_TEXT).agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    for _ in range(levels):
        merged = runs[-1].withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", *_TEXT)
        runs.append(merged.agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    # Only texts with copies have to send a decision back.
    decided = runs.pop().where("group_size > 1")
    while runs:
        parents = decided.withColumnRenamed("run", "parent")
        children = runs.pop().select("run", *_TEXT).withColumn("parent", F.floor(F.col("run") / fan_in))
        decided = children.join(parents, ["parent", *_TEXT]).drop("parent")

    return rows.join(decided, ["run", *_TEXT], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), F.lit(True)).otherwise(F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_one_copy(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of `docs` per distinct text, with the columns of `docs`.

    It is the row that `mark_copies` keeps. Several rows with the kept id and text count as
    one, whichever their other columns; different texts with one id all stay.
    """
    copies = mark_copies(docs, keep).where("group_size > 1")
    rows = copies.groupBy(F.xxhash64("doc_id", "text_sha256").alias("key")).agg(F.first("kept").alias("spare"), F.count("*").alias("n"))
    return without(docs, rows.where("not spare or n > 1").select("key", "spare"))
