"""Approximate and sampled views over stored posts: sketches and samples
that stay cheap however large the feed grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags
from tagpulse.functions.timeutil import utc_day
from tagpulse.operators.heavy_hitters import heavy_hitters
from tagpulse.operators.units import normalized_units
from tagpulse.plans import inputs

# Relative standard deviation of the HyperLogLog++ estimates (1%: a 5% error
# is five standard deviations away).
DISTINCT_RSD = 0.01
# Rank accuracy of percentile estimates: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtags per UTC day of posting (HyperLogLog++)."""
    p = inputs.posts(spark, data_dir, ["created_at", "text"])
    occ = p.select(utc_day("created_at").alias("day"), F.explode(extract_hashtags("text")).alias("hashtag"))
    return occ.groupBy("day").agg(F.approx_count_distinct("hashtag", DISTINCT_RSD).alias("distinct_hashtags"))


def approx_hashtag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags holding at least 1% of all mentions, found with bounded memory."""
    p = inputs.posts(spark, data_dir, ["text"])
    return heavy_hitters(p.select(F.explode(extract_hashtags("text")).alias("hashtag")))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the lexicon score per topic."""
    units = normalized_units(
        inputs.posts(spark, data_dir, ["text"]), inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir), matched_only=True
    )
    q = F.percentile_approx("score", [0.5, 0.9], PERCENTILE_ACCURACY)
    return units.groupBy("topic").agg(F.count(F.lit(1)).alias("units"), q.alias("q")).select(
        "topic", "units", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_distinct_authors_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors of the stored rows of each topic."""
    d = inputs.dictionary(spark, data_dir)
    p = inputs.posts(spark, data_dir, ["author_id", "text"])
    units = normalized_units(p, d, None, keep=["author_id"], matched_only=True)
    return units.groupBy("topic").agg(F.approx_count_distinct("author_id", DISTINCT_RSD).alias("authors"))


def sampled_posts_per_topic(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A uniform sample of min(k, n) distinct posts per topic, fixed by ``seed``.

    Each post gets a pseudo-random priority from a hash of (seed, post_id),
    equal for all copies of the post; the k smallest priorities of each
    topic form a uniform sample without replacement. ``dense_rank`` keeps
    copies on one rank, and Spark applies the rank limit inside each task
    before the shuffle, so a large topic sends at most k ranks per task.
    """
    d = inputs.dictionary(spark, data_dir)
    p = inputs.posts(spark, data_dir, ["post_id", "text"])
    topical = normalized_units(p, d, None, keep=["post_id"], matched_only=True)
    keyed = topical.withColumn("_priority", F.xxhash64(F.lit(seed), "post_id"))
    w = Window.partitionBy("topic").orderBy("_priority", "post_id")
    chosen = keyed.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= k).select("topic", "post_id").distinct()
    return chosen.join(p, "post_id").groupBy("topic", "post_id").agg(F.first("text", ignorenulls=True).alias("text"))
