"""Connected components of an undirected graph, in few rounds even for long paths.

Every round rewires the edges twice. The large-star step links each node's larger
neighbours to the smallest node it knows; the small-star step does the same for its
smaller neighbours. Both keep components intact and shrink a path by a constant
factor, so the number of rounds grows with the logarithm of the longest path. The
edges end as one star per component, centred on its smallest node.

A node's smallest neighbour is found by an aggregation that combines map-side, and
the joins leave a node with very many edges to adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import session


def _rewire(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, links["a"] == smallest["node"]).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("least"))
    return _rewire(both.where("b > a"), smallest).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges point from the larger node to the smaller one.
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    own = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return _rewire(edges, smallest).where("a <> b").unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (src, dst); component is its smallest node.

    Rows with a NULL end are ignored; a node that only links to itself is its own
    component. Runs until a round changes no edge; each round is checkpointed to the
    shared checkpoint folder, which cuts the lineage.
    """
    session.checkpoint_root(edges.sparkSession)
    known = edges.where("src is not null and dst is not null").select("src", "dst").checkpoint()
    current = (
        known.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    )
    state = None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        # Count and an order-free checksum tell whether the set of edges moved.
        seen = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if seen == state:
            break
        state = seen
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = linked.select(F.col("component").alias("node"), "component").distinct()
    alone = known.where("src = dst").select(F.col("src").alias("node")).distinct().join(
        linked.select("node").unionByName(roots.select("node")), "node", "left_anti"
    )
    return linked.unionByName(roots).unionByName(alone.select("node", F.col("node").alias("component")))
