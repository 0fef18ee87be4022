"""Hashtag counts, rankings, trends, bursts and co-occurrence over stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_time, utc_day
from tagpulse.operators import hashtags as ht
from tagpulse.operators.pairs import unordered_pairs
from tagpulse.operators.ranking import top_k, top_k_per
from tagpulse.plans import inputs


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: occurrences over all stored rows and distinct posts mentioning it."""
    occ = ht.occurrences(inputs.posts(spark, data_dir, ["post_id", "text"]), keep=["post_id"])
    return occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("post_id").alias("posts"))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned hashtags of the whole feed, ranked."""
    counts = ht.mention_counts(ht.occurrences(inputs.posts(spark, data_dir, ["text"])))
    return top_k(counts, k)


def top_hashtags_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned hashtags of each UTC day of posting."""
    occ = ht.occurrences(inputs.posts(spark, data_dir, ["created_at", "text"]), keep=[utc_day("created_at").alias("day")])
    return top_k_per(ht.mention_counts(occ, ["day"]), ["day"], k)


def hashtag_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of every hashtag per UTC hour of posting."""
    occ = ht.occurrences(inputs.posts(spark, data_dir, ["created_at", "text"]), keep=[floor_time("created_at", MICROS_PER_HOUR).alias("hour")])
    return ht.mention_counts(occ, ["hour"])


def trending_hashtags_sliding(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top k hashtags of one-hour windows sliding every 15 minutes over posting time.

    Mentions are first counted per 15-minute slot, then each slot's counts
    are added to the four windows covering it, so the shuffle carries slot
    totals rather than every occurrence four times.
    """
    slot = 15 * MICROS_PER_MINUTE
    occ = ht.occurrences(inputs.posts(spark, data_dir, ["created_at", "text"]), keep=[floor_time("created_at", slot).alias("slot")])
    per_slot = ht.mention_counts(occ, ["slot"])
    offsets = F.array(*[F.lit(i * slot) for i in range(4)])
    windows = per_slot.select(
        F.explode(F.transform(offsets, lambda o: F.timestamp_micros(F.unix_micros("slot") - o))).alias("window_start"),
        "hashtag",
        "mentions",
    )
    totals = windows.groupBy("window_start", "hashtag").agg(F.sum("mentions").alias("mentions"))
    return top_k_per(totals, ["window_start"], k)


def hashtag_burst_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions against the mean of the 7 preceding calendar days."""
    occ = ht.occurrences(inputs.posts(spark, data_dir, ["created_at", "text"]), keep=[utc_day("created_at").alias("day")])
    daily = ht.mention_counts(occ, ["day"]).withColumn("_d", F.unix_date("day"))
    previous_week = Window.partitionBy("hashtag").orderBy("_d").rangeBetween(-7, -1)
    baseline = F.coalesce(F.sum("mentions").over(previous_week), F.lit(0)) / F.lit(7.0)
    out = daily.withColumn("baseline", baseline)
    return out.select("day", "hashtag", "mentions", "baseline", (F.col("mentions") / (F.lit(1.0) + F.col("baseline"))).alias("burst"))


def cooccurrence_edges(posts: DataFrame) -> DataFrame:
    """Per unordered hashtag pair: the number of distinct posts holding both.

    Copies of a post are brought together while it is still one short row, not
    one row per pair. Each post then lists its pairs once, so that a hot pair
    comes down to one partial count per task before the second shuffle.
    """
    tags = ht.distinct_tags_per_row(posts.select("post_id", "text"), keep=["post_id"]).where(F.size("tags") > 1)
    texts = tags.groupBy("post_id").agg(F.collect_set("tags").alias("texts"))
    pairs = F.flatten(F.transform("texts", lambda t: unordered_pairs(t, "hashtag_a", "hashtag_b")))
    listed = texts.select("post_id", F.size("texts").alias("n"), F.sort_array(pairs).alias("pairs"))
    # Differing texts of one post may share pairs, which are neighbours now.
    once = F.filter("pairs", lambda pair, i: (i == 0) | (pair != F.get("pairs", i - 1)))
    rows = listed.select("post_id", F.explode(F.when(F.col("n") > 1, once).otherwise(F.col("pairs"))).alias("pr"))
    return rows.groupBy("pr.hashtag_a", "pr.hashtag_b").agg(F.count("post_id").alias("posts"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list of hashtags appearing together in posts."""
    return cooccurrence_edges(inputs.posts(spark, data_dir, ["post_id", "text"]))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First posting and arrival time of each hashtag, with its mentions."""
    occ = ht.occurrences(inputs.posts(spark, data_dir, ["created_at", "received_at", "text"]), keep=["created_at", "received_at"])
    return occ.groupBy("hashtag").agg(
        F.min("created_at").alias("first_created_at"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("mentions"),
    )
