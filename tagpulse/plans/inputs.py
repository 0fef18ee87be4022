"""Loading the stored tables and lookups a job needs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators.lookups import Lexicon, Modifiers, TopicDictionary, load_subscription, load_subscriptions
from tagpulse.sources.tables import read_spread, read_table

# The subscription the tracking relay and the popularity job use.
TRACKING_SUBSCRIPTION = 101


def posts(spark: SparkSession, data_dir: str, columns: list | None = None, where=None) -> DataFrame:
    """Stored post deliveries, pruned to ``columns`` and filtered by ``where`` at the scan."""
    return read_spread(spark, data_dir, "feed_posts", columns, where)


def raw_feed(spark: SparkSession, data_dir: str, columns: list | None = None) -> DataFrame:
    return read_spread(spark, data_dir, "feed_raw", columns)


def relay_lines(spark: SparkSession, data_dir: str, columns: list | None = None) -> DataFrame:
    return read_spread(spark, data_dir, "relay_lines", columns)


def dictionary(spark: SparkSession, data_dir: str) -> TopicDictionary:
    return TopicDictionary(read_table(spark, data_dir, "topic_tags"))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def modifiers(spark: SparkSession, data_dir: str) -> Modifiers:
    return Modifiers(read_table(spark, data_dir, "valence_modifiers"))


def subscription(spark: SparkSession, data_dir: str, sub_id: int = TRACKING_SUBSCRIPTION):
    return load_subscription(read_table(spark, data_dir, "subscriptions"), sub_id)


def subscriptions(spark: SparkSession, data_dir: str):
    return load_subscriptions(read_table(spark, data_dir, "subscriptions"))
