"""Co-mention pairs, their PageRank centrality, and alias-linked name clusters.

Both graph algorithms are iterative DataFrame jobs: each round is a join of
edges to the current values and an aggregation, partitioned by node. Lineage
is cut every few rounds with ``checkpoint()`` into the shared checkpoint
folder, and convergence is tested on the checkpointed values, so Spark's driver
only ever receives one number per test.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertone.session import cut_lineage


def co_mention_pairs(mentions: DataFrame) -> DataFrame:
    """Posts naming both people, per outlet, for each unordered pair of distinct people.

    Pairs are formed inside each post's (small) set of distinct names, so no
    pair is built across posts.
    """
    per_post = mentions.groupBy("post_id", "outlet").agg(
        F.array_sort(F.collect_set("person")).alias("_p")).where(F.size("_p") >= 2)
    idx = F.sequence(F.lit(0), F.size("_p") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice("_p", i + 2, F.size("_p")),
        lambda b: F.struct(F.col("_p")[i].alias("person_a"), b.alias("person_b")))))
    exploded = per_post.select("outlet", F.inline(pairs))
    return exploded.groupBy("outlet", "person_a", "person_b").agg(F.count(F.lit(1)).alias("posts"))


def pagerank(pairs: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             rounds_per_check: int = 5) -> DataFrame:
    """PageRank of every node of each outlet's weighted, undirected co-mention graph.

    score(v) = (1 - d)/n + d * sum_u score(u) * w(u, v) / W(u), n nodes per outlet.
    Iterates until the largest change over a check interval is below ``tol``.
    Each round shrinks changes by ``damping``, which must lie between 0 and 1; a
    run that takes far longer than that explains raises an error.
    """
    if not 0 < damping < 1 or tol <= 0:
        raise ValueError("damping must lie between 0 and 1, and tol above 0")
    enough = 2 * math.ceil(math.log(tol) / math.log(damping)) + 10 * rounds_per_check
    w = F.col("posts").cast("double")
    edges = pairs.select("outlet", F.col("person_a").alias("src"), F.col("person_b").alias("dst"), w.alias("w")) \
        .unionByName(pairs.select("outlet", F.col("person_b").alias("src"),
                                  F.col("person_a").alias("dst"), w.alias("w")))
    totals = edges.groupBy("outlet", "src").agg(F.sum("w").alias("_wt"))
    nodes = totals.select("outlet", F.col("src").alias("person"))
    counts = nodes.groupBy("outlet").agg(F.count(F.lit(1)).alias("n"))
    teleport = (F.lit(1.0 - damping) / F.col("n")).alias("teleport")
    # Every node of an undirected graph receives from its neighbours, so each
    # edge carries its destination's teleport term and a round is one join of
    # edges to scores plus one aggregation. Edges are stored partitioned by
    # source, so each round shuffles only the scores.
    edges = cut_lineage(
        edges.join(totals, ["outlet", "src"]).join(counts, "outlet")
        .select("outlet", "src", "dst", (F.col("w") / F.col("_wt")).alias("p"), teleport)
        .repartition("outlet", "src"))
    scores = cut_lineage(nodes.join(counts, "outlet").select(
        "outlet", "person", (F.lit(1.0) / F.col("n")).alias("score")))
    rounds = 0
    while True:
        prev = scores
        for _ in range(rounds_per_check):
            scores = edges.join(scores.select("outlet", F.col("person").alias("src"), "score"),
                                ["outlet", "src"]) \
                .groupBy("outlet", F.col("dst").alias("person")).agg(
                    (F.first("teleport") + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
        rounds += rounds_per_check
        scores = cut_lineage(scores)
        change = scores.join(prev.select("outlet", "person", F.col("score").alias("_old")),
                             ["outlet", "person"]).agg(
            F.max(F.abs(F.col("score") - F.col("_old")))).first()[0]
        if change is None or change < tol:
            break
        if rounds > enough:
            raise RuntimeError(f"PageRank still changes by {change} after {rounds} rounds; tol is too small")
    return scores.select("outlet", "person", "score")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Least node name of each node's component: ``(name, cluster)``.

    ``nodes`` has ``name``; ``links`` has ``a``, ``b`` (undirected; links with a
    null are left out). Each round hangs all neighbours of a node from the least
    one, first those above the node and then those below it, until every
    component is a star. The number of rounds grows with the logarithm of the
    longest chain of links; there is no limit to it.
    """
    edges = cut_lineage(_downward(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _hang(both, both.where("v > u"))
        edges = _hang(edges, edges.unionByName(edges.select("u", F.col("u").alias("v")).distinct()))
        before, state = state, _state(edges)
        if state == before:
            break
    names = nodes.select("name").unionByName(edges.select(F.col("u").alias("name"))) \
        .unionByName(edges.select(F.col("v").alias("name"))).distinct()
    return names.join(edges.select(F.col("u").alias("name"), "v"), "name", "left") \
        .select("name", F.coalesce("v", "name").alias("cluster"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the greater to the lesser end."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _hang(edges: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the far end of each moved edge to the least of its near end and that end's neighbours."""
    least = cut_lineage(edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least")))
    return cut_lineage(_downward(moved.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    """Two numbers that tell whether the edges have changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first())
