"""Streaming jobs. Every micro-batch runs through the same functions as a
stored table, with lookup tables of any size; the sinks turn the totals of
batches into totals since start.

Restarting with the same checkpoint location and result table resumes where
the job stopped; new locations start from zero.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions import feedjson
from tagpulse.functions.text import extract_hashtags
from tagpulse.functions.timeutil import MICROS_PER_HOUR, floor_time
from tagpulse.operators.aggregates import with_average
from tagpulse.operators.lookups import Lexicon, Subscription, TopicDictionary
from tagpulse.operators.ranking import top_k
from tagpulse.operators.units import normalized_units, strict_units
from tagpulse.streaming.sinks import ResultTableSink, TotalsLogSink, summed

log = logging.getLogger(__name__)

# Micro-batch interval of the live jobs.
LIVE_TRIGGER = {"processingTime": "2 seconds"}
# Process what is available now, in as many batches as needed, then stop.
CATCH_UP_TRIGGER = {"availableNow": True}


def polarity_totals(units: DataFrame, keys: list) -> DataFrame:
    return units.groupBy(*keys).agg(F.sum("polarity").cast("long").alias("sentiment_sum"), F.count(F.lit(1)).alias("post_count"))


def all_totals(totals: DataFrame) -> DataFrame:
    """One row with the sum of every column."""
    return totals.agg(*[F.sum(c).alias(c) for c in totals.columns])


def _since_start(before: DataFrame, added: DataFrame) -> DataFrame:
    both = before.drop("average_sentiment").unionByName(added.drop("average_sentiment"))
    return with_average(summed(both, ["topic"]))


def line_topic_table(path: str, dictionary: TopicDictionary, lexicon: Lexicon, line: str = "line") -> ResultTableSink:
    """Per-topic totals since start of a stream of lines, strict matching."""

    def totals(lines: DataFrame) -> DataFrame:
        return with_average(polarity_totals(strict_units(lines, dictionary, lexicon, line=line, matched_only=True), ["topic"]))

    return ResultTableSink(path, totals, _since_start)


def post_topic_table(path: str, dictionary: TopicDictionary, lexicon: Lexicon) -> ResultTableSink:
    """Per-topic totals since start of a stream of posts, normalized matching."""

    def totals(posts: DataFrame) -> DataFrame:
        return with_average(polarity_totals(normalized_units(posts, dictionary, lexicon, matched_only=True), ["topic"]))

    return ResultTableSink(path, totals, _since_start)


def accepted_messages(raw: DataFrame) -> DataFrame:
    """``_v``, the parsed message, of every accepted raw message.

    Rejected messages are counted per batch as the observed metric
    ``feed_rejects`` (in each batch's progress report) and skipped.
    """
    staged = feedjson.with_variant(raw)
    staged = staged.withColumn("reason", feedjson.reject_reason("value", F.col("_v")))
    staged = staged.observe(
        "feed_rejects",
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return staged.where(F.col("reason").isNull()).drop("reason", "value")


def tracked_hashtag_counts(posts: DataFrame, subscription: Subscription) -> DataFrame:
    """Running mentions of a subscription's tracked tags among the posts it keeps.

    Tags are filtered to the tracked list before grouping, so the state has
    at most one row per tracked tag.
    """
    staged = posts.select("lang", "lon", "lat", extract_hashtags("text").alias("_tags"))
    kept = staged.where(subscription.passes(F.col("_tags")))
    tracked = F.transform(F.lit(subscription.track or [""]), lambda t: F.lower(t))
    mentions = kept.select(F.explode(F.filter("_tags", lambda h: F.array_contains(tracked, h))).alias("hashtag"))
    return mentions.groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def all_hashtag_counts(posts: DataFrame) -> DataFrame:
    """Running mentions of every hashtag (state grows with the tag vocabulary)."""
    return posts.select(F.explode(extract_hashtags("text")).alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("mentions")
    )


def leaderboard(path: str, k: int) -> ResultTableSink:
    """The k most mentioned hashtags, from the changed counts of each batch.

    Counts only rise, so the new leaders are among the old ones and the tags
    that changed; no batch ranks all hashtags.
    """

    def lead(before: DataFrame, changed: DataFrame) -> DataFrame:
        both = before.unionByName(changed).groupBy("hashtag").agg(F.max("mentions").alias("mentions"))
        return top_k(both, k)

    return ResultTableSink(path, lambda changed: top_k(changed, k), lead)


def hourly_topic_table(path: str, dictionary: TopicDictionary, lexicon: Lexicon) -> TotalsLogSink:
    """Per-topic totals in whole UTC hours of posting time.

    A post arriving any time later still updates its hour, so nothing is
    dropped.
    """
    hour = floor_time("created_at", MICROS_PER_HOUR).alias("window_start")

    def totals(posts: DataFrame) -> DataFrame:
        return polarity_totals(normalized_units(posts, dictionary, lexicon, keep=[hour], matched_only=True), ["window_start", "topic"])

    return TotalsLogSink(path, totals, ["window_start", "topic"])


def start(
    result: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a result stream through a ``foreachBatch`` handler with a checkpoint."""
    writer = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(**(trigger or LIVE_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(
    result: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, then stop; rerun to resume."""
    query = start(result, handler, checkpoint, output_mode, CATCH_UP_TRIGGER)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
