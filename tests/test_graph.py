"""Graph algorithms against brute-force versions on a small made-up graph."""

from __future__ import annotations

import random

import numpy as np

from starforge.operators.components import connected_components
from starforge.plans import graph


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _random_pairs(seed=5, nodes=60, edges=150):
    rng = random.Random(seed)
    names = [f"user_{i}" for i in range(nodes)] + [" user_1", "USER_2"]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(edges)]
    # A long path makes label propagation take several rounds.
    pairs += [(f"chain_{i}", f"chain_{i + 1}") for i in range(12)]
    return [(a, b) for a, b in pairs if a != b]


def test_components_match_union_find(spark):
    pairs = _random_pairs()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {n: min(ms) for ms in groups.values() for n in ms}
    got = {r.node: r.component for r in connected_components(_edges(spark, pairs)).collect()}
    assert got == expected


def test_a_long_path_is_one_component(spark):
    names = [f"m{i * 617 % 1000:04d}" for i in range(1000)]
    got = connected_components(_edges(spark, list(zip(names, names[1:], strict=False)) + [("solo", "solo")])).collect()
    assert {r.component for r in got if r.node != "solo"} == {"m0000"}
    assert len(got) == 1001


def test_pagerank_matches_power_iteration(spark):
    pairs = _random_pairs(seed=9) + [("user_3", "user_4")] * 5
    nodes = sorted({n for p in pairs for n in p})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b in pairs:
        weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ weights[out > 0]
        rank = (1 - 0.85) / n + 0.85 * (flow + dangling / n)
    got = {r.node: r.score for r in graph.pagerank(_edges(spark, pairs)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in index.items():
        assert abs(got[node] - rank[i]) / rank[i] < 1e-4


def test_graph_jobs_on_the_tables(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from starforge.jobs import reports
    from starforge.jobs.common import staged_log

    folder = os.path.join(data_root, "odd")
    edges = [
        (r.src, r.dst)
        for r in graph.matching_edges(staged_log(spark, folder, F.col("event") == "study_matching")).collect()
    ]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    sizes = {}
    for node in parent:
        sizes[find(node)] = sizes.get(find(node), 0) + 1
    got = {r.dl_member_id: (r.component, r.component_size) for r in reports.matching_graph_components(spark, folder).collect()}
    assert got == {n: (find(n), sizes[find(n)]) for n in parent}

    nodes = sorted(parent)
    index = {n: i for i, n in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    rank = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(500):
        flow = (rank[out > 0] / out[out > 0]) @ weights[out > 0]
        rank = 0.15 / len(nodes) + 0.85 * (flow + rank[out == 0].sum() / len(nodes))
    scores = {r.dl_member_id: r.score for r in reports.member_influence_rank(spark, folder).collect()}
    assert scores.keys() == set(nodes)
    for node, i in index.items():
        assert abs(scores[node] - rank[i]) / rank[i] < 1e-4
