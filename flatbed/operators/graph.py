"""Graph operators on edge DataFrames: connected components and weighted PageRank.

Both iterate whole-table joins and aggregations; each round's result is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatbed.operators.skew import hot_keys, skew_join
from flatbed.session import checkpoint_root


def _freeze(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _freeze_dealt(df: DataFrame) -> DataFrame:
    """Freeze ``df`` as its plan deals it out by a key, so that later joins on that key leave its rows where they are.

    A plan that adaptive execution may still change doesn't tell how its rows are dealt out, so the
    checkpoint would forget it. This one step has nothing to adapt and is planned without.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _freeze(df)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of canonical edges ``(a, b)``, as ``(u, v)``."""
    return edges.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                         F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    return (df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
              .where(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of ``u`` to the smallest node of ``u``'s neighbourhood."""
    low = _undirected(edges).groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _canonical(skew_join(edges.toDF("u", "v"), low, "u"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach ``u`` and its smaller neighbours to the smallest of them."""
    down = edges.toDF("v", "u")
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    return _canonical(skew_join(down, low, "u").select(F.explode(F.array("u", "v")).alias("v"), "m"), "v", "m")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a root to a leaf and every leaf has one root.

    One job: each node's roles are counted (how often it is the smaller end, how often the
    larger), and the forest is a set of stars when no node is a leaf twice or both a root and
    a leaf.
    """
    roles = _undirected(edges).select(F.col("u").alias("node"), (F.col("u") < F.col("v")).alias("root"))
    per_node = roles.groupBy("node").agg(F.count_if("root").alias("r"), F.count_if(~F.col("root")).alias("l"))
    bad = per_node.agg(F.sum(F.when((F.col("l") > 1) | ((F.col("l") > 0) & (F.col("r") > 0)), 1)
                             .otherwise(0)).alias("bad")).first()["bad"]
    return not bad


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where component is the smallest node connected to it.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) shrink every component to a star around its minimum in a
    logarithmic number of rounds. Direction, repeats and self-edges are ignored; a node seen
    only on self-edges is its own component. A hub node's many edges meet its single
    neighbourhood-minimum row in each round's join, in a form that adaptive execution can split
    over many tasks. ``edges`` is computed once.
    """
    distinct = _freeze(edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
                            .where(F.col("a").isNotNull()).distinct())
    nodes = distinct.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current = distinct.where("a != b")
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _freeze(_small_star(_large_star(current)))
    else:
        raise RuntimeError("connected components did not converge")
    return (skew_join(nodes, current.select(F.col("b").alias("node"), F.col("a").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def earliest_arrivals(edges: DataFrame, src: str, dst: str, at: str, start: str, since: dt.datetime) -> DataFrame:
    """When something that leaves ``start`` at or after ``since`` can first reach each other node: ``(node, reached_at)``.

    It moves along an edge at the edge's time ``at``, and on from there by strictly later edges. Each round
    follows the edges of the nodes whose time has just improved, so the rounds are as many as the
    longest quickest path has edges. Edges with a NULL are left out.
    """
    spark = edges.sparkSession
    later = _freeze(edges.select(F.col(src).alias("_from"), F.col(dst).alias("node"), F.col(at).alias("_at"))
                         .where(F.col("_from").isNotNull() & F.col("node").isNotNull() & (F.col("_at") >= F.lit(since))).distinct())
    # The first edge may be as early as ``since`` itself.
    first = since - dt.timedelta(microseconds=1)
    best = spark.createDataFrame([(start, first)], "node string, reached_at timestamp").withColumn("_better", F.lit(True))
    while not best.where("_better").isEmpty():
        reached = best.where("_better").select(F.col("node").alias("_from"), "reached_at")
        found = skew_join(later, reached, "_from").where("_at > reached_at").groupBy("node").agg(F.min("_at").alias("_found"))
        better = F.col("_found").isNotNull() & (F.col("reached_at").isNull() | (F.col("_found") < F.col("reached_at")))
        best = _freeze(best.drop("_better").join(found, "node", "full")
                           .select("node", F.least("reached_at", "_found").alias("reached_at"), better.alias("_better")))
    return best.where(F.col("node") != start).select("node", "reached_at")


def _hashed(name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(name))


def _distinct_hash_seed(names: DataFrame, n: int) -> int:
    """A seed under which the ``n`` different nodes of ``names`` have ``n`` different hashes."""
    seed = 0
    while names.select(_hashed("node", seed)).distinct().count() < n:
        seed += 1
    return seed


def _target_lists(links: DataFrame, longest: int = 10_000) -> DataFrame:
    """Edges ``(s, d, w)`` as ``(s, targets)``: a source's edges in one row, or in several of about ``longest`` edges each."""
    piece = F.pmod("d", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("s")) / longest))
    return links.withColumn("_piece", piece).groupBy("s", "_piece").agg(F.collect_list(F.struct("d", "w")).alias("targets")).drop("_piece")


def pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 300, partitions: int | None = None,
             hot_share: float = 0.01) -> DataFrame:
    """Weighted PageRank ``(node, rank)``; ranks sum to 1.

    Each node passes ``damping`` of its rank to its targets in proportion to edge weight;
    nodes without out-edges spread theirs evenly; every node also gets ``(1 - damping) / N``.
    Iterates until the L1 change is below ``tol``. Rounds work on numbers in place of node names.
    Edges are hash-partitioned by source once and checkpointed, except those of sources holding
    ``hot_share`` or more of the edges, which stay spread and meet their ranks by broadcast; each
    round shuffles only contributions, and looks ranks up by hash, so the edges are never sorted.
    """
    spark = edges.sparkSession
    n_parts = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = _freeze(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).groupBy(
        F.col(src).alias("s"), F.col(dst).alias("d")).agg(F.sum(weight).cast("double").alias("w")))
    names = _freeze(named.select(F.explode(F.array("s", "d")).alias("node")).distinct())
    n = names.count()
    if n == 0:
        return names.withColumn("rank", F.lit(None).cast("double"))
    seed = _distinct_hash_seed(names, n)
    w = named.select(_hashed("s", seed).alias("s"), _hashed("d", seed).alias("d"), "w")
    # Sources holding a large share of the edges stay spread out and meet their ranks by
    # broadcast (at most 1/share sources); the rest are hash-partitioned by source once, so
    # each round joins them with the ranks without moving the edges again.
    hot = hot_keys(w, "s", hot_share)
    is_hot = F.col("s").isin(hot) if hot else F.lit(False)
    links = _freeze_dealt(_target_lists(w.where(~is_hot).repartition(n_parts, "s")))
    hot_links = _freeze(w.where(is_hot)) if hot else None
    out_w = w.groupBy(F.col("s").alias("id")).agg(F.sum("w").alias("out"))
    ranks = _freeze(names.select(_hashed("node", seed).alias("id")).join(out_w, "id", "left")
                         .select("id", "out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        shares = ranks.where(F.col("out").isNotNull()).select(F.col("id").alias("s"), (F.col("rank") / F.col("out")).alias("share"))
        flows = links.join(shares.hint("shuffle_hash"), "s").select("share", F.inline("targets"))
        if hot_links is not None:
            flows = flows.unionByName(hot_links.join(F.broadcast(shares.where(is_hot)), "s").drop("s"))
        contrib = flows.groupBy(F.col("d").alias("id")).agg(F.sum(F.col("w") * F.col("share")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (ranks.join(contrib.hint("shuffle_hash"), "id", "left")
                    .select("id", "out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                            F.col("rank").alias("_old")))
        # Every round reads the previous one twice, so the plan would double each round
        # without a cut: each round is checkpointed to reliable storage.
        nxt = _freeze(nxt)
        stats = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("out").isNull(), F.col("rank")).otherwise(0.0)).alias("dangling")).first()
        ranks, dangling = nxt.drop("_old"), stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return names.withColumn("id", _hashed("node", seed)).join(ranks, "id").select("node", "rank")
    raise RuntimeError(f"ranks did not converge to {tol} in {max_iter} rounds")
