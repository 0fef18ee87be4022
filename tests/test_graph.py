"""Graph jobs against brute-force versions on small graphs built here."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.operators import graph

EDGES = [("a", "b", 3), ("b", "c", 5), ("c", "a", 4), ("d", "e", 3), ("e", "f", 7), ("x", "y", 9), ("c", "d", 1)]


def arcs(spark, edges=EDGES):
    df = spark.createDataFrame(edges, "hashtag_a string, hashtag_b string, posts long")
    return graph.undirected(df)


def test_components_match_search(spark):
    labels = {r.node: r.label for r in graph.connected_components(arcs(spark)).collect()}
    adj = defaultdict(set)
    for a, b, _ in EDGES:
        adj[a].add(b)
        adj[b].add(a)
    for node in adj:
        seen, todo = {node}, [node]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        assert labels[node] == min(seen)


def test_page_rank_matches_power_iteration(spark):
    ranks = {r.node: r.rank for r in graph.page_rank(arcs(spark)).collect()}
    nodes = sorted({n for a, b, _ in EDGES for n in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, p in EDGES:
        w[idx[a], idx[b]] += p
        w[idx[b], idx[a]] += p
    share = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * share.T @ r
    for n in nodes:
        assert ranks[n] == pytest.approx(r[idx[n]], abs=1e-10)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)


def test_label_propagation_rounds(spark):
    seeds = spark.createDataFrame([("a", "red", 1), ("f", "blue", 2)], "node string, topic string, priority int")
    got = {r.node: (r.topic, r.round) for r in graph.propagate_labels(arcs(spark), seeds).collect()}
    # Round 1: b and c touch a (red); e touches f (blue). Round 2: d sees c (red, 1) and e (blue, 3).
    assert got["a"] == ("red", 0) and got["f"] == ("blue", 0)
    assert got["b"] == ("red", 1) and got["c"] == ("red", 1) and got["e"] == ("blue", 1)
    assert got["d"] == ("blue", 2)
    assert "x" not in got and "y" not in got


def test_label_propagation_tie_goes_to_priority(spark):
    edges = [("s1", "n", 2), ("s2", "n", 2)]
    seeds = spark.createDataFrame([("s1", "late", 5), ("s2", "early", 1)], "node string, topic string, priority int")
    got = {r.node: r.topic for r in graph.propagate_labels(arcs(spark, edges), seeds).collect()}
    assert got["n"] == "early"


def test_graph_jobs_on_stored_posts(spark, sf001):
    from tagpulse.plans import graph as graph_jobs
    from tagpulse.plans import hashtags

    comps = graph_jobs.tag_cooccurrence_components(spark, sf001)
    edges = hashtags.hashtag_cooccurrence(spark, sf001).where(F.col("posts") >= 3)
    nodes = edges.select(F.col("hashtag_a").alias("h")).union(edges.select("hashtag_b")).distinct()
    assert comps.count() == nodes.count()
    assert comps.where(F.col("component") > F.col("hashtag")).count() == 0
    ranks = graph_jobs.tag_rank(spark, sf001)
    assert ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1.0, abs=1e-9)
    expansion = graph_jobs.topic_dictionary_expansion(spark, sf001)
    assert expansion.where(F.col("round") < 1).count() == 0


@pytest.mark.parametrize("job", ["propagate_labels", "page_rank"])
def test_arcs_are_computed_once(spark, job):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    known = arcs(spark)
    seeds = spark.createDataFrame([("a", "chess", 1)], "node string, topic string, priority int")
    graph_job = getattr(graph, job)
    graph_job(known.mapInArrow(counted, known.schema), *([seeds] if job == "propagate_labels" else [])).collect()
    assert computed.value == 2 * len(EDGES)
