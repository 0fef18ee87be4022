"""Idempotent upserts into the posts table."""

import tempfile

from pyspark.sql import functions as F

from tagpulse.operators.posts_table import PostStore

from .conftest import sortable


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/feed_posts.parquet")
    once = PostStore(spark, tempfile.mkdtemp(prefix="posts-"))
    once.merge(posts)
    split = PostStore(spark, tempfile.mkdtemp(prefix="posts-"))
    late = posts.where(F.col("received_at") >= "2025-04-15")
    early = posts.where(F.col("received_at") < "2025-04-15")
    split.merge(late)
    split.merge(early)
    split.merge(posts)
    cols = ["post_id", "first_received_at", "deliveries", "text"]
    assert sortable(once.posts().select(*cols).collect()) == sortable(split.posts().select(*cols).collect())
    want = posts.groupBy("post_id").agg(F.min("received_at").alias("f"), F.count_distinct("received_at").alias("d"))
    assert sortable(once.posts().select("post_id", "first_received_at", "deliveries").collect()) == sortable(want.collect())
