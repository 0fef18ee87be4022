"""Topic dictionary, topic assignment, scoring and topic-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import clean_text, extract_hashtags, split_tokens
from tagpulse.functions.timeutil import utc_day
from tagpulse.operators import aggregates
from tagpulse.operators.matching import topics_found, words_found
from tagpulse.operators.pairs import unordered_pairs
from tagpulse.operators.topics import strict_live, topics_mentioned
from tagpulse.operators.units import found_units, normalized_units, posts_to_lines, strict_units
from tagpulse.plans import inputs
from tagpulse.sources.tables import read_table


def topic_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct tag as written: resolved topic, topic count, strict liveness."""
    tags = read_table(spark, data_dir, "topic_tags")
    return tags.groupBy("tag").agg(
        F.min_by("topic", F.struct("priority", "topic")).alias("topic"),
        F.count_distinct("topic").cast("int").alias("topics"),
    ).select("tag", "topic", "topics", strict_live("tag").alias("strict_live"))


def dictionary_entry_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary entry: lines it matches in strict mode and stored rows in normalized mode."""
    tags = read_table(spark, data_dir, "topic_tags").select("topic", "tag").distinct()
    posts = inputs.posts(spark, data_dir, ["text"])
    # Counted per token first, so that the join meets each token once.
    line_tokens = posts_to_lines(posts).select(F.explode(F.array_distinct(F.transform(split_tokens(clean_text("line")), lambda t: F.lower(t)))).alias("tag"))
    strict_counts = line_tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("strict_lines"))
    post_tags = posts.select(F.explode(F.array_distinct(extract_hashtags("text"))).alias("tag_lower"))
    normal_counts = post_tags.groupBy("tag_lower").agg(F.count(F.lit(1)).alias("normalized_posts"))

    out = tags.withColumn("tag_lower", F.lower("tag")).join(strict_counts, "tag", "left").join(normal_counts, "tag_lower", "left")
    return out.select(
        "topic",
        "tag",
        F.coalesce("strict_lines", F.lit(0)).cast("long").alias("strict_lines"),
        F.coalesce("normalized_posts", F.lit(0)).cast("long").alias("normalized_posts"),
    )


def topic_assign_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each relay line's strict topic (null when none matches)."""
    lines = inputs.relay_lines(spark, data_dir, ["line_seq", "line"])
    return strict_units(lines, inputs.dictionary(spark, data_dir), None, keep=["line_seq"])


def topic_assign_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's normalized topic (null when none matches)."""
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return normalized_units(posts, inputs.dictionary(spark, data_dir), None, keep=["post_id", "received_at"])


def lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score and polarity of every stored row."""
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return normalized_units(posts, None, inputs.lexicon(spark, data_dir), keep=["post_id", "received_at"])


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """VADER-style compound score of every stored row, with its sign."""
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    scored = normalized_units(posts, None, inputs.lexicon(spark, data_dir), keep=["post_id", "received_at"], modifiers=inputs.modifiers(spark, data_dir))
    return scored.withColumnRenamed("score", "compound")


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean polarity of the stored rows mentioning each hashtag (once per row)."""
    posts = inputs.posts(spark, data_dir, ["text"])
    tags = F.array_distinct(extract_hashtags("text"))
    scored = normalized_units(posts.where(F.size(tags) > 0), None, inputs.lexicon(spark, data_dir), keep=[tags.alias("tags")])
    per_tag = scored.select(F.explode("tags").alias("hashtag"), "polarity")
    agg = per_tag.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"), F.sum("polarity").cast("long").alias("sentiment_sum"))
    return aggregates.with_average(agg, "sentiment_sum", "posts").select("hashtag", "posts", "sentiment_sum", "average_sentiment")


def topic_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's share of all stored rows per UTC day of posting."""
    posts = inputs.posts(spark, data_dir, ["created_at", "text"])
    units = normalized_units(posts, inputs.dictionary(spark, data_dir), None, keep=[utc_day("created_at").alias("day")])
    counts = units.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("posts"))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.select("day", "topic", "posts", (F.col("posts") / day_total).alias("share")).where(F.col("topic").isNotNull())


def topic_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts mentioning dictionary tags of two topics at once, per topic pair."""
    mentioned = topics_mentioned(inputs.posts(spark, data_dir, ["post_id", "text"]), inputs.dictionary(spark, data_dir), ["post_id"])
    pairs = mentioned.select("post_id", F.explode(unordered_pairs(F.col("topics"), "topic_a", "topic_b")).alias("pr"))
    return pairs.groupBy(F.col("pr.topic_a").alias("topic_a"), F.col("pr.topic_b").alias("topic_b")).agg(
        F.count_distinct("post_id").alias("posts")
    )


def topic_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lexicon words push each topic's sentiment up or down, and by how much.

    Per topic, the contributions add up to the sum of its posts' lexicon scores.
    """
    posts = inputs.posts(spark, data_dir, ["post_id", "text"])
    found = found_units(posts, "text", ["post_id"], inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir))
    words = found.select("post_id", F.get(topics_found(), 0).alias("topic"), F.explode(words_found()).alias("w")).where(F.col("topic").isNotNull())
    # Per post first: a post delivered often, or a word in every post, is one partial row per task.
    per_post = words.groupBy("topic", "w.word", "post_id").agg(F.count(F.lit(1)).alias("n"), F.sum("w.valence").alias("total"))
    return per_post.groupBy("topic", "word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts"), F.sum("total").alias("contribution")
    )


def running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative per-topic result after every UTC arrival day, quiet topics carried forward."""
    d = inputs.dictionary(spark, data_dir)
    lex = inputs.lexicon(spark, data_dir)
    posts = inputs.posts(spark, data_dir, ["received_at", "text"])
    units = normalized_units(posts, d, lex, keep=[utc_day("received_at").alias("day")], matched_only=True)
    daily = units.groupBy("day", "topic").agg(F.sum("polarity").cast("long").alias("s"), F.count(F.lit(1)).alias("n"))
    span = posts.agg(F.min(utc_day("received_at")).alias("lo"), F.max(utc_day("received_at")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    grid = days.select("day", F.explode(F.lit(d.topics)).alias("topic"))
    filled = grid.join(daily, ["day", "topic"], "left").fillna(0, ["s", "n"])
    month = F.year("day") * 12 + F.month("day")
    cum = aggregates.running_sums(filled, ["topic"], "day", month, ["s", "n"])
    out = cum.where(F.col("cum_n") > 0).select(
        "day", "topic", F.col("cum_s").alias("sentiment_sum"), F.col("cum_n").alias("post_count")
    )
    return aggregates.with_average(out)
