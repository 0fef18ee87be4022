"""Streaming jobs run over stored tables read as streams.

Each job reads its table as a stream, processes everything available,
stops, and returns the stored result read back. Run with the live trigger
(``tagpulse.streaming.jobs.LIVE_TRIGGER``) the same jobs follow a growing
table every 2 seconds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions import feedjson
from tagpulse.functions.text import extract_hashtags
from tagpulse.operators import alarms, history
from tagpulse.operators.aggregates import with_average
from tagpulse.operators.units import normalized_units
from tagpulse.plans import inputs, topic_sentiment
from tagpulse.session import ensure_json_duplicates_last_wins, new_work_dir
from tagpulse.sources import feed
from tagpulse.sources.tables import stream_table
from tagpulse.streaming import jobs
from tagpulse.streaming.sinks import FirstArrivalSink, ResultTableSink, TopicResultPublisher, TotalsLogSink, push_snapshots

log = logging.getLogger(__name__)

RESULT = ["topic", "sentiment_sum", "post_count", "average_sentiment"]


def start_line_topic_sentiment(
    spark: SparkSession,
    data_dir: str,
    work: str,
    lines_dir: str | None = None,
    transport=None,
    on_error: str = "raise",
    printer=log.info,
    trigger: dict = jobs.LIVE_TRIGGER,
) -> tuple[StreamingQuery, ResultTableSink]:
    """Start the line job: by default a batch every 2 seconds until stopped.

    Resumes from ``work``'s checkpoint. Lines are read from ``lines_dir``
    (default ``data_dir``), the dictionary and lexicon from ``data_dir``. Each
    non-empty batch result is printed, stored under ``work/results`` and,
    given a ``transport``, published as a snapshot.
    """
    store = jobs.line_topic_table(f"{work}/results", inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir))
    publisher = TopicResultPublisher(transport=transport, store=store, printer=printer, on_error=on_error)
    lines = stream_table(spark, lines_dir or data_dir, "relay_lines").select("line")
    return jobs.start(lines, publisher, f"{work}/checkpoint", trigger=trigger), store


def run_line_topic_sentiment(spark: SparkSession, data_dir: str, work: str, **options) -> ResultTableSink:
    """Run the line job over what ``relay_lines`` holds now, then stop."""
    query, store = start_line_topic_sentiment(spark, data_dir, work, trigger=jobs.CATCH_UP_TRIGGER, **options)
    query.awaitTermination()
    return store


def line_stream_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic-sentiment job: running per-topic means of line polarities."""
    store = run_line_topic_sentiment(spark, data_dir, new_work_dir(spark, "line_stream_topic_sentiment"))
    return store.latest(spark).select(*RESULT)


def raw_feed_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed messages streamed end to end, normalized mode, totals since start."""
    ensure_json_duplicates_last_wins(spark)
    work = new_work_dir(spark, "raw_feed_topic_sentiment")
    store = jobs.post_topic_table(f"{work}/results", inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir))
    messages = jobs.accepted_messages(stream_table(spark, data_dir, "feed_raw").select("value"))
    jobs.run_available(messages.select(feedjson.string_member(F.col("_v"), "$.text").alias("text")), store, f"{work}/checkpoint")
    return store.latest(spark).select(*RESULT)


def stream_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts streamed, normalized mode, every topic's totals since start."""
    work = new_work_dir(spark, "stream_topic_sentiment")
    store = jobs.post_topic_table(f"{work}/results", inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir))
    jobs.run_available(stream_table(spark, data_dir, "feed_posts").select("text"), store, f"{work}/checkpoint")
    return store.latest(spark).select(*RESULT)


def run_topic_sentiment_updates(spark: SparkSession, data_dir: str, work: str, posts_dir: str | None = None) -> DataFrame:
    """Bring the change feed under ``work`` up to date with the posts that arrived since the last run.

    A batch stores only the totals of the arrival intervals that its own posts
    fall in; totals since start are added up on read. So late posts correct
    their interval, and no state grows with the feed.
    """
    topics = inputs.dictionary(spark, data_dir)
    posts = stream_table(spark, posts_dir or data_dir, "feed_posts").select("received_at", "text")
    lexicon = inputs.lexicon(spark, data_dir)

    def totals(batch: DataFrame) -> DataFrame:
        return history.interval_columns(normalized_units(batch, topics, lexicon, keep=["received_at"], matched_only=True), topics.topics)

    store = ResultTableSink(f"{work}/totals", totals)
    jobs.run_available(posts, store, f"{work}/checkpoint")
    return history.changes_of_totals(store.batches(spark), topics.topics)


def stream_topic_sentiment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed: after each 2-second arrival interval, the new totals of the topics that changed."""
    return run_topic_sentiment_updates(spark, data_dir, new_work_dir(spark, "stream_topic_sentiment_updates"))


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live popularity of subscription 101's tracked tags among the posts it keeps."""
    work = new_work_dir(spark, "stream_hashtag_counts")
    store = ResultTableSink(f"{work}/results")
    result = jobs.tracked_hashtag_counts(stream_table(spark, data_dir, "feed_posts"), inputs.subscription(spark, data_dir))
    jobs.run_available(result, store, f"{work}/checkpoint", output_mode="complete")
    return store.latest(spark).select("hashtag", "mentions")


def stream_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Live leaderboard: the k most mentioned hashtags since start, after each batch."""
    work = new_work_dir(spark, "stream_top_hashtags")
    store = jobs.leaderboard(f"{work}/results", k)
    result = jobs.all_hashtag_counts(stream_table(spark, data_dir, "feed_posts"))
    jobs.run_available(result, store, f"{work}/checkpoint", output_mode="update")
    return store.latest(spark).select("rank", "hashtag", "mentions")


def event_time_window_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic totals in hourly windows of posting time; late rows update their window."""
    work = new_work_dir(spark, "event_time_window_sentiment")
    store = jobs.hourly_topic_table(f"{work}/results", inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir))
    jobs.run_available(stream_table(spark, data_dir, "feed_posts").select("created_at", "text"), store, f"{work}/checkpoint")
    return with_average(store.current(spark)).select("window_start", *RESULT)


def start_hashtag_dashboard(
    spark: SparkSession,
    data_dir: str,
    work: str,
    feed_dir: str | None = None,
    transport=None,
    on_error: str = "raise",
    trigger: dict = jobs.LIVE_TRIGGER,
) -> tuple[StreamingQuery, TotalsLogSink, list[str]]:
    """Start the hashtag-popularity service: by default a batch every 2 seconds until stopped.

    Raw messages are read from ``feed_dir`` (default ``data_dir``), the tracked
    tags from the subscription. Each batch stores the mentions of its own
    arrival intervals; with a ``transport`` the totals after each of them are
    pushed in order. Resumes from ``work``'s checkpoint. Returns the query, the
    stored mentions and the tracked tags.
    """
    ensure_json_duplicates_last_wins(spark)
    subscription = inputs.subscription(spark, data_dir)
    tags = subscription.tracked_tags()
    messages = jobs.accepted_messages(stream_table(spark, feed_dir or data_dir, "feed_raw").select("received_at", "value"))
    posts = feed.message_fields(messages, ["received_at"]).withColumn("tags", extract_hashtags("text"))
    kept = posts.where(subscription.passes(F.col("tags"))).select("received_at", "tags")
    store = TotalsLogSink(f"{work}/mentions", lambda batch: history.mention_columns(batch, tags), ["batch_start"])
    totals = ResultTableSink(f"{work}/totals", jobs.all_totals, lambda before, new: jobs.all_totals(before.unionByName(new)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        intervals = store(batch, batch_id)
        since_start = totals(intervals.drop("batch_start"), batch_id)
        if transport is not None:
            after, own = (df.first() for df in (since_start, jobs.all_totals(intervals.drop("batch_start"))))
            before = [(after[f"n{i}"] or 0) - (own[f"n{i}"] or 0) for i in range(len(tags))]
            push_snapshots(history.mention_snapshots(intervals, tags, before), transport, on_error)

    return jobs.start(kept, handle, f"{work}/checkpoint", trigger=trigger), store, tags


def run_hashtag_dashboard(spark: SparkSession, data_dir: str, work: str, **options) -> DataFrame:
    """Run the service over what the raw feed holds now; the chart after every interval so far."""
    query, store, tags = start_hashtag_dashboard(spark, data_dir, work, trigger=jobs.CATCH_UP_TRIGGER, **options)
    query.awaitTermination()
    return history.mention_snapshots(store.current(spark), tags)


def live_hashtag_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw messages to a live chart of each tracked hashtag's mentions since start."""
    return run_hashtag_dashboard(spark, data_dir, new_work_dir(spark, "live_hashtag_dashboard"))


def run_sentiment_alarm(spark: SparkSession, data_dir: str, work: str, posts_dir: str | None = None, trigger: dict = jobs.CATCH_UP_TRIGGER) -> DataFrame:
    """Follow the posts and compare each topic's hours with the day before; returns all hours so far.

    After each batch the alarms of the hours it touched are logged. Late posts
    correct their hour and the 24 hours that are compared with it.
    """
    store = TotalsLogSink(f"{work}/hours", lambda batch: alarms.hourly_moments(topic_sentiment.rule_based_units(spark, batch, data_dir, keep=["created_at"])), ["window_start", "topic"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store(batch, batch_id).select("window_start", "topic")
        raised = alarms.shifts(store.current(spark)).where("alarm").join(touched, ["window_start", "topic"], "left_semi")
        for r in raised.orderBy(F.desc("window_start")).limit(20).collect():
            log.warning("sentiment of %s at %s is %+.1f deviations off the day before", r.topic, r.window_start, r["shift"])

    posts = stream_table(spark, posts_dir or data_dir, "feed_posts").select("created_at", "text")
    jobs.start(posts, handle, f"{work}/checkpoint", trigger=trigger).awaitTermination()
    return alarms.shifts(store.current(spark))


def topic_sentiment_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a topic's sentiment departs from that of the day before."""
    return run_sentiment_alarm(spark, data_dir, new_work_dir(spark, "topic_sentiment_alarm"))


DEDUP_COLUMNS = ["post_id", "created_at", "received_at", "author_id", "lang", "text", "lon", "lat"]


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post passed on once, at its first arrival, however late its copies come."""
    work = new_work_dir(spark, "stream_dedup_posts")
    sink = FirstArrivalSink(f"{work}/posts", DEDUP_COLUMNS)
    jobs.run_available(stream_table(spark, data_dir, "feed_posts").select(*DEDUP_COLUMNS), sink, f"{work}/checkpoint")
    return sink.read(spark).select(*DEDUP_COLUMNS)
