"""Feed subscription filters and their counts over stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags
from tagpulse.operators import filters
from tagpulse.plans import inputs
from tagpulse.sources.tables import read_table

POST_COLUMNS = ["post_id", "created_at", "received_at", "author_id", "lang", "text", "lon", "lat"]


def language_filter(spark: SparkSession, data_dir: str, sub_id: int = inputs.TRACKING_SUBSCRIPTION) -> DataFrame:
    """Stored rows whose language the subscription accepts (exact codes)."""
    s = inputs.subscription(spark, data_dir, sub_id)
    return inputs.posts(spark, data_dir, POST_COLUMNS, where=s.language_test(pushable=True))


def bounding_box_filter(spark: SparkSession, data_dir: str, sub_id: int = inputs.TRACKING_SUBSCRIPTION) -> DataFrame:
    """Stored rows located inside the subscription's box, bounds included."""
    s = inputs.subscription(spark, data_dir, sub_id)
    test = s.box_test(pushable=True)
    return inputs.posts(spark, data_dir, POST_COLUMNS, where=test if test is not None else F.lit(False))


def track_filter(spark: SparkSession, data_dir: str, sub_id: int = inputs.TRACKING_SUBSCRIPTION) -> DataFrame:
    """Stored rows mentioning a tracked hashtag (exact, case-insensitive)."""
    s = inputs.subscription(spark, data_dir, sub_id)
    test = s.track_test(extract_hashtags("text"))
    posts = inputs.posts(spark, data_dir)
    return (posts.where(test) if test is not None else posts.limit(0)).select(*POST_COLUMNS)


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (subscription, passing stored row) pair in one pass over the posts."""
    return filters.passing_subscriptions(
        inputs.posts(spark, data_dir, ["post_id", "received_at", "lang", "lon", "lat", "text"]), read_table(spark, data_dir, "subscriptions")
    )


def keyword_regex_filter(spark: SparkSession, data_dir: str, sub_id: int = inputs.TRACKING_SUBSCRIPTION) -> DataFrame:
    """Stored rows whose lower-cased text contains a keyword (literal, case-insensitive)."""
    s = inputs.subscription(spark, data_dir, sub_id)
    test = s.keyword_test("text")
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return (posts.where(F.coalesce(test, F.lit(False))) if test is not None else posts.limit(0)).select("post_id", "received_at", "text")


def subscription_kept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each test of each subscription."""
    return filters.subscription_test_counts(
        inputs.posts(spark, data_dir, ["lang", "lon", "lat", "text"]), inputs.subscriptions(spark, data_dir)
    )


def tracked_hashtag_popularity(spark: SparkSession, data_dir: str, sub_id: int = inputs.TRACKING_SUBSCRIPTION) -> DataFrame:
    """Mentions of each tracked hashtag of a subscription in the rows it keeps."""
    s = inputs.subscription(spark, data_dir, sub_id)
    return filters.tracked_mentions(inputs.posts(spark, data_dir, ["lang", "lon", "lat", "text"]), s)


def substring_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row flagged when its lower-cased text holds a dictionary tag."""
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return filters.substring_flags(posts, read_table(spark, data_dir, "topic_tags"), ["post_id", "received_at"])
