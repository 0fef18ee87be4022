"""Raw feed messages: acceptance, typed posts, rejects and relay lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagpulse.functions import feedjson
from tagpulse.functions.text import extract_hashtags, frame_lines
from tagpulse.operators.lookups import Subscription

log = logging.getLogger(__name__)


def with_reason(raw: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_v`` (the parsed message) and ``reason``: null for accepted
    messages, else why it is skipped."""
    parsed = feedjson.with_variant(raw, value)
    return parsed.withColumn("reason", feedjson.reject_reason(value, F.col("_v")))


def accepted_texts(raw: DataFrame, keep: list = ("raw_id", "received_at"), value: str = "value") -> DataFrame:
    """Accepted messages with ``keep`` columns, post_id and the text member as is."""
    staged = with_reason(raw.select(*keep, value), value).where(F.col("reason").isNull())
    v = F.col("_v")
    return staged.select(
        *keep,
        feedjson.integer_member(v, "$.id").alias("post_id"),
        feedjson.string_member(v, "$.text").alias("text"),
    )


def typed_posts(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every message with its reason and typed fields (null where absent or mistyped)."""
    return message_fields(with_reason(raw, value), ["raw_id", "received_at", value, "reason"])


def message_fields(messages: DataFrame, keep: list) -> DataFrame:
    """``keep`` and the typed fields of parsed messages (column ``_v``)."""
    v = F.col("_v")
    text = feedjson.string_member(v, "$.text")
    return messages.select(
        *keep,
        feedjson.integer_member(v, "$.id").alias("post_id"),
        feedjson.feed_timestamp(feedjson.string_member(v, "$.created_at")).alias("created_at"),
        feedjson.integer_member(v, "$.user.id").alias("author_id"),
        feedjson.string_member(v, "$.lang").alias("lang"),
        text.alias("text"),
        F.coalesce(feedjson.string_member(v, "$.extended.full_text"), text).alias("full_text"),
        feedjson.number_member(v, "$.coordinates.coordinates[0]").alias("lon"),
        feedjson.number_member(v, "$.coordinates.coordinates[1]").alias("lat"),
    )


POST_COLUMNS = ["raw_id", "received_at", "post_id", "created_at", "author_id", "lang", "text", "full_text", "lon", "lat"]


def reject_counts(raw: DataFrame, value: str = "value") -> DataFrame:
    """Skipped messages per reason."""
    return (
        with_reason(raw.select(value), value)
        .select("reason")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def deletion_notices(raw: DataFrame) -> DataFrame:
    """post_id and ``noticed_at`` (the earliest arrival) of every post that the feed asks to delete.

    A notice counts if its ``delete.status.id`` is an integer; all other messages delete nothing.
    """
    notices = with_reason(raw.select("received_at", "value")).where(F.col("reason") == "notice")
    ids = notices.select(feedjson.integer_member(F.col("_v"), "$.delete.status.id").alias("post_id"), "received_at")
    return ids.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.min("received_at").alias("noticed_at"))


def observe_rejects(df: DataFrame, name: str = "feed_rejects") -> tuple[DataFrame, Observation]:
    """Count accepted and rejected messages as the job runs, without stopping it."""
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return observed, obs


def forward_lines(texts: DataFrame, keep: list = ("raw_id",)) -> DataFrame:
    """Frame each text as text + LF and read it back as lines (line_no 0-based)."""
    return texts.select(*keep, F.posexplode(frame_lines("text")).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def relay_forward(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """The relay: accept messages, skip and count the rest, forward text lines.

    Lines keep arrival order within each input partition (scan order and
    explode order are kept); the observation reports accepted and rejected
    counts once the result is computed.
    """
    staged, obs = observe_rejects(with_reason(raw.select("raw_id", "value")))
    texts = staged.where(F.col("reason").isNull()).select("raw_id", feedjson.string_member(F.col("_v"), "$.text").alias("text"))
    return forward_lines(texts), obs


def keyword_relay_forward(raw: DataFrame, subscription: Subscription) -> DataFrame:
    """The tracking relay: accepted posts passing the subscription and its
    keyword filter, forwarded as lines."""
    posts = typed_posts(raw.select("raw_id", "received_at", "value")).where(F.col("reason").isNull())
    test = subscription.passes(extract_hashtags("text"))
    keywords = subscription.keyword_test("text")
    if keywords is not None:
        test = test & F.coalesce(keywords, F.lit(False))
    return forward_lines(posts.where(test).select("raw_id", "text"))
