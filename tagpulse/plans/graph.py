"""Jobs on the hashtag co-occurrence graph: clusters, centrality and
dictionary expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import graph
from tagpulse.plans import inputs
from tagpulse.plans.hashtags import cooccurrence_edges
from tagpulse.sources.tables import read_table


def frequent_arcs(spark: SparkSession, data_dir: str, min_posts: int) -> DataFrame:
    """Both directions of each co-occurrence edge held by at least ``min_posts`` posts."""
    edges = cooccurrence_edges(inputs.posts(spark, data_dir, ["post_id", "text"])).where(F.col("posts") >= min_posts)
    return graph.undirected(edges)


def tag_cooccurrence_components(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Each connected hashtag with its component (smallest member) and component size."""
    labels = graph.connected_components(frequent_arcs(spark, data_dir, min_posts))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("hashtag"), F.col("label").alias("component"), "size")


def tag_rank(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Weighted PageRank of hashtags in the co-occurrence graph."""
    ranks = graph.page_rank(frequent_arcs(spark, data_dir, min_posts))
    return ranks.select(F.col("node").alias("hashtag"), "rank")


def topic_dictionary_expansion(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Hashtags proposed for each topic by spreading topics from dictionary tags."""
    tags = read_table(spark, data_dir, "topic_tags")
    seeds = tags.groupBy(F.lower("tag").alias("node")).agg(F.min_by(F.struct("topic", "priority"), F.struct("priority", "topic")).alias("t"))
    seeds = seeds.select("node", F.col("t.topic").alias("topic"), F.col("t.priority").alias("priority"))
    labels = graph.propagate_labels(frequent_arcs(spark, data_dir, min_posts), seeds)
    return labels.where(F.col("round") > 0).select(F.col("node").alias("hashtag"), "topic", F.col("round").cast("int").alias("round"))
