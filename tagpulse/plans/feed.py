"""Jobs over the raw feed: parse, skip, land, and forward as lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.session import ensure_json_duplicates_last_wins, new_work_dir
from tagpulse.sources import feed
from tagpulse.plans import inputs

log = logging.getLogger(__name__)


def json_post_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw messages with raw_id, received_at, post_id and text as is."""
    ensure_json_duplicates_last_wins(spark)
    return feed.accepted_texts(inputs.raw_feed(spark, data_dir, ["raw_id", "received_at", "value"]))


def malformed_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped raw messages counted per reason."""
    ensure_json_duplicates_last_wins(spark)
    return feed.reject_counts(inputs.raw_feed(spark, data_dir, ["value"]))


def feed_relay_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the relay forwards: raw_id, line_no, line for each accepted message.

    Lines come in the order of arrival. The number of skipped messages of each
    kind is written to the log.
    """
    ensure_json_duplicates_last_wins(spark)
    raw = inputs.raw_feed(spark, data_dir, ["raw_id", "value"])
    log.info("skipped messages: %s", [tuple(r) for r in feed.reject_counts(raw).collect()])
    lines, _ = feed.relay_forward(raw)
    return lines.orderBy("raw_id", "line_no")


def keyword_relay_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the tracking relay forwards for subscription 101 and its keywords."""
    ensure_json_duplicates_last_wins(spark)
    return feed.keyword_relay_forward(
        inputs.raw_feed(spark, data_dir, ["raw_id", "received_at", "value"]), inputs.subscription(spark, data_dir)
    )


def ingest_raw_feed(raw: DataFrame, target: str) -> dict:
    """Land raw messages under ``target``: ``outcome=accepted`` holds the typed
    posts and ``outcome=rejected`` the quarantined messages with their reason.

    One pass over the input writes both folders; overwriting makes a rerun
    over the same input leave both unchanged. Returns the message counts.
    """
    typed = feed.typed_posts(raw.select("raw_id", "received_at", "value"))
    staged = typed.select(
        *feed.POST_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    observed, obs = feed.observe_rejects(staged)
    observed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(target)
    counts = obs.get
    log.info("raw feed landed at %s: %s", target, counts)
    return counts


def _landed(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """Landed messages of one outcome, possibly none."""
    none = feed.typed_posts(spark.createDataFrame([], "raw_id long, received_at timestamp, value string"))
    columns = none.select(*feed.POST_COLUMNS, "value", "reason", F.lit("").alias("outcome"))
    return spark.read.schema(columns.schema).parquet(target).where(F.col("outcome") == outcome)


def read_landed_posts(spark: SparkSession, target: str) -> DataFrame:
    return _landed(spark, target, "accepted").select(*feed.POST_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return _landed(spark, target, "rejected").select("raw_id", "received_at", "value", "reason")


def raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed as typed posts plus a quarantine; return the posts table."""
    ensure_json_duplicates_last_wins(spark)
    target = new_work_dir(spark, "raw_feed_ingest")
    ingest_raw_feed(inputs.raw_feed(spark, data_dir, ["raw_id", "received_at", "value"]), target)
    return read_landed_posts(spark, target)
