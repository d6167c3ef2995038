"""The member matching graph: its edges, and influence by PageRank.

Edges come from staged study_matching rows between two different, non-NULL
members. PageRank iterates DataFrame joins and aggregations; each
iteration's state is checkpointed to the shared checkpoint folder, which cuts
the growing lineage and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matching_edges(staged: DataFrame) -> DataFrame:
    """Directed (src, dst) member pairs of each staged study matching."""
    return staged.where(
        (F.col("event") == "study_matching")
        & F.col("dl_member_id").isNotNull()
        & F.col("dl_matched_with").isNotNull()
        & (F.col("dl_member_id") != F.col("dl_matched_with"))
    ).select(F.col("dl_member_id").alias("src"), F.col("dl_matched_with").alias("dst"))


def _keep(df: DataFrame) -> DataFrame:
    # Each iteration's state is checkpointed to the shared folder: the next
    # iteration refers to it twice, so without a cut its plan would double.
    return df.checkpoint()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """(node, score): stationary PageRank of a weighted directed graph; scores sum to 1.

    Repeated edges add weight; a node's score flows to its targets in
    proportion to edge weight; nodes without out-edges spread their score
    uniformly; teleport is uniform. Iterates until no score changes by more
    than `tolerance` relative to itself; damping below 1 shrinks the changes by
    that factor each time, so this always happens.
    """
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = weighted.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    links = links.checkpoint()
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.col("has_out").isNotNull().alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    ranks = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    while True:
        flow = (
            links.join(ranks.select(F.col("node").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = ranks.select("node", "has_out", F.col("score").alias("_old")).join(
            flow, F.col("node") == flow["dst"], "left"
        ).select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
            "_old",
        )
        updated = _keep(updated)
        stats = updated.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
        ).first()
        dangling = stats["dangling"] or 0.0
        ranks = updated.drop("_old")
        if stats["delta"] is not None and stats["delta"] < tolerance:
            break
    return ranks.select("node", "score")
