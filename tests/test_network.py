"""Graph and sketch operators against brute force on graphs and rows built here."""

import datetime as dt
import random

import numpy as np

from flatbed.operators import graph
from flatbed.plans.flatten import flatten_transactions


def _components_brute(edges):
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
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    names = [f"C{i}" for i in range(60)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(45)] + [("C5", "C5"), ("C9", "C10"), ("C10", "C9")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in graph.connected_components(df, "a", "b").collect()}
    assert got == _components_brute(edges)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    names = [f"P{i}" for i in range(25)]
    edges = [(rng.choice(names), rng.choice(names[:20])) for _ in range(70)]
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "a string, b string, w int")
    got = {r.node: r.rank for r in graph.pagerank(df, "a", "b", "w").collect()}
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    W = np.zeros((n, n))
    for a, b in edges:
        W[idx[a], idx[b]] += 1
    out = W.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        contrib = (r[out > 0, None] * W[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9


def _reached(edges, start, since):
    """Earliest arrivals by following all edges in time order; edges of one instant don't follow each other."""
    best, edges = {}, sorted((at, a, b) for a, b, at in edges if None not in (a, b, at) and at >= since)
    for at in sorted({e[0] for e in edges}):
        now = {b for t, a, b in edges if t == at and (a == start or best.get(a, at) < at)}
        best.update({b: at for b in now if b not in best and b != start})
    return best


def test_rank_keeps_edges_where_they_are(spark):
    # Made-up edges of 40 sources, one of them with many targets.
    rows = [(i % 40, i, 1.0) for i in range(400)] + [(7, i, 2.0) for i in range(1000, 1300)]
    edges = spark.createDataFrame(rows, "s long, d long, w double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    links = graph._freeze_dealt(graph._target_lists(edges.repartition(16, "s"), longest=50))
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    assert sorted((r.s, t.d, t.w) for r in links.collect() for t in r.targets) == sorted(rows)
    assert max(len(r.targets) for r in links.collect()) < 100
    assert "Exchange" not in links.groupBy("s").count()._jdf.queryExecution().executedPlan().toString()
