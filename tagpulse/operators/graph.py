"""Iterative jobs on the hashtag co-occurrence graph.

The graph is an edge DataFrame (``src``, ``dst``, ``weight``) holding both
directions of each undirected edge. Every algorithm is a loop of joins and
aggregations; the state of each round is checkpointed to the shared
checkpoint folder, which cuts the lineage so a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root


def undirected(edges: DataFrame, a: str = "hashtag_a", b: str = "hashtag_b", weight: str = "posts") -> DataFrame:
    """Both directions of each edge as (src, dst, weight)."""
    forward = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(weight).cast("double").alias("weight"))
    backward = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), F.col(weight).cast("double").alias("weight"))
    return forward.unionByName(backward)


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(arcs: DataFrame) -> DataFrame:
    """node -> smallest node of its component, by min-label propagation
    with pointer jumping.

    Each round a node takes the smallest label among itself and its
    neighbours, then the label of the node its label names (labels only
    decrease and always name a node of the same component). Jumping brings
    the number of rounds from the graph's diameter down to about its
    logarithm. The loop stops when no label changes.
    """
    arcs = _cut(arcs.select("src", "dst"))
    labels = _cut(arcs.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        offers = arcs.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        stepped = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        their = stepped.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        updated = stepped.join(their, "label", "left").select("node", F.least("label", F.coalesce("_jump", "label")).alias("label"))
        updated = _cut(updated)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def page_rank(arcs: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, block: int = 10) -> DataFrame:
    """Weighted PageRank: rank(v) = (1-d)/N + d * sum rank(u) * w(u,v) / W(u).

    Starts from 1/N. Every node of the graph has an edge in both
    directions, so each round is one join of ranks with edge shares and one
    aggregate per destination. Rounds run in blocks within one plan; each
    block's result is checkpointed, and the loop stops once the block's
    last round changed no rank by more than ``tolerance``.
    """
    arcs = _cut(arcs)
    out_weight = arcs.groupBy("src").agg(F.sum("weight").alias("_w"))
    shares = _cut(arcs.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("share")))
    nodes = shares.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    teleport = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        flow = shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        return flow.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(teleport) + F.lit(damping) * F.sum(F.col("rank") * F.col("share"))).alias("rank")
        )

    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    while True:
        for _ in range(block - 1):
            ranks = step(ranks)
        before = _cut(ranks)
        after = _cut(step(before).join(before.withColumnRenamed("rank", "previous"), "node"))
        delta = after.agg(F.max(F.abs(F.col("rank") - F.col("previous"))).alias("d")).first().d
        ranks = after.select("node", "rank")
        if delta <= tolerance:
            return ranks


def propagate_labels(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Round-by-round topic spreading from labelled seed nodes.

    ``seeds`` holds (node, topic, priority). In each round every unlabelled
    node with labelled neighbours takes the topic with the greatest summed
    edge weight to them, ties going to the smallest priority; all nodes of a
    round decide from the labels at its start. Returns (node, topic,
    priority, round) for every labelled node, seeds with round 0.
    """
    arcs = _cut(arcs)  # counted from the posts once, not in every round
    graph_nodes = arcs.select(F.col("src").alias("node")).distinct()
    labels = _cut(seeds.join(graph_nodes, "node").select("node", "topic", "priority", F.lit(0).alias("round")))
    for r in count(1):
        votes = (
            arcs.join(labels.select(F.col("node").alias("src"), "topic", "priority"), "src")
            .join(labels.select(F.col("node").alias("dst")), "dst", "left_anti")
            .groupBy("dst", "topic", "priority")
            .agg(F.sum("weight").alias("score"))
        )
        best = Window.partitionBy("dst").orderBy(F.desc("score"), F.asc("priority"), F.asc("topic"))
        chosen = votes.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
            F.col("dst").alias("node"), "topic", "priority", F.lit(r).alias("round")
        )
        chosen = _cut(chosen)
        if chosen.limit(1).count() == 0:
            return labels
        labels = _cut(labels.unionByName(chosen))
