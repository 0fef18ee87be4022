"""Topic sentiment jobs over stored posts and relay lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.timeutil import utc_day
from tagpulse.operators import aggregates
from tagpulse.operators.units import normalized_units, posts_to_lines, strict_units
from tagpulse.plans import inputs


def topic_sentiment_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic sentiment of the relay lines of every stored post, strict matching.

    Each stored row (repeats included) is framed into lines; each line gets
    the topic of its first dictionary token and the sign of its lexicon
    score. One post can count for two topics through two lines.
    """
    lines = posts_to_lines(inputs.posts(spark, data_dir, ["text"]))
    units = strict_units(lines, inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir), matched_only=True)
    return aggregates.topic_sentiment(units)


def topic_sentiment_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic sentiment of whole stored posts, case-insensitive hashtag matching."""
    units = normalized_units(
        inputs.posts(spark, data_dir, ["text"]), inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir), matched_only=True
    )
    return aggregates.topic_sentiment(units)


def relay_line_units(spark: SparkSession, data_dir: str, keep: list = (), matched_only: bool = True) -> DataFrame:
    """Relay lines with strict topic and polarity."""
    lines = inputs.relay_lines(spark, data_dir, ["line", *[k for k in keep if isinstance(k, str)]])
    return strict_units(
        lines, inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir), keep=list(keep), matched_only=matched_only
    )


def relay_line_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic sentiment of every relay line, strict matching (batch form)."""
    return aggregates.topic_sentiment(relay_line_units(spark, data_dir))


def polarity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral relay lines per topic."""
    return aggregates.polarity_breakdown(relay_line_units(spark, data_dir))


def topic_sentiment_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic sentiment with each distinct post_id counted once.

    Copies of a post carry the same content, so the post is scored once per
    stored row and then reduced to one unit per post_id by an aggregate with
    map-side combining; a post delivered many times costs one partial row
    per task.
    """
    units = normalized_units(
        inputs.posts(spark, data_dir, ["post_id", "text"]),
        inputs.dictionary(spark, data_dir),
        inputs.lexicon(spark, data_dir),
        keep=["post_id"],
        matched_only=True,
    )
    per_post = units.groupBy("post_id").agg(F.min("topic").alias("topic"), F.min("polarity").alias("polarity"))
    return aggregates.topic_sentiment(per_post)


def _normalized_with(spark: SparkSession, data_dir: str, keep: list) -> DataFrame:
    return normalized_units(
        inputs.posts(spark, data_dir),
        inputs.dictionary(spark, data_dir),
        inputs.lexicon(spark, data_dir),
        keep=keep,
        matched_only=True,
    )


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic sentiment per UTC day of posting (created_at)."""
    units = _normalized_with(spark, data_dir, [utc_day("created_at").alias("day")])
    return aggregates.topic_sentiment(units, keys=("day",))


def topic_sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic sentiment per stored language code (null is its own group)."""
    units = _normalized_with(spark, data_dir, ["lang"])
    return aggregates.topic_sentiment(units, keys=("lang",))


def topic_sentiment_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic sentiment per 10-degree cell of located posts."""
    located = inputs.posts(spark, data_dir, ["text", "lon", "lat"]).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    units = normalized_units(
        located,
        inputs.dictionary(spark, data_dir),
        inputs.lexicon(spark, data_dir),
        keep=[
            (F.floor(F.col("lon") / 10) * 10).cast("int").alias("cell_lon"),
            (F.floor(F.col("lat") / 10) * 10).cast("int").alias("cell_lat"),
        ],
        matched_only=True,
    )
    return aggregates.topic_sentiment(units, keys=("cell_lon", "cell_lat"))


def rule_based_units(spark: SparkSession, posts: DataFrame, data_dir: str, keep: list = (), matched_only: bool = True) -> DataFrame:
    """Posts (by default those with a topic) with their normalized topic and the sign of their rule-based compound score."""
    lookups = inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir)
    return normalized_units(posts, *lookups, keep=keep, matched_only=matched_only, modifiers=inputs.modifiers(spark, data_dir))


def topic_sentiment_rule_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic mean sign of the rule-based (VADER-style) compound score.

    Units and topics as in normalized mode, repeats included; the polarity is
    the sign of the compound score, with no neutral band.
    """
    return aggregates.topic_sentiment(rule_based_units(spark, inputs.posts(spark, data_dir, ["text"]), data_dir))
