"""Jobs over stored posts: framing, cleaning, hashtags, language mix,
repeated texts, lateness and the deduplicated posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import clean_text as clean_expr
from tagpulse.functions.text import extract_hashtags as hashtags_expr
from tagpulse.functions.text import extract_written_hashtags
from tagpulse.functions.text import strip_punctuation as strip_expr
from tagpulse.functions.timeutil import utc_day
from tagpulse.operators import posts_table
from tagpulse.operators.lateness import late_rows
from tagpulse.operators.units import posts_to_lines
from tagpulse.plans import inputs
from tagpulse.session import ensure_json_duplicates_last_wins, new_work_dir
from tagpulse.sources import feed
from tagpulse.sources.live_table import LiveTable


def line_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines of every stored row: post_id, received_at, line_no, line."""
    return posts_to_lines(inputs.posts(spark, data_dir, ["post_id", "received_at", "text"]), keep=["post_id", "received_at"])


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every stored row."""
    p = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return p.select("post_id", "received_at", clean_expr("text").alias("cleaned"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every stored row with only letters, numbers, '_' and '#' kept."""
    p = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return p.select("post_id", "received_at", strip_expr("text").alias("stripped"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence: post_id, received_at, position, hashtag (lower-cased)."""
    p = inputs.posts(spark, data_dir, ["post_id", "received_at", "text"])
    return p.select("post_id", "received_at", F.posexplode(hashtags_expr("text")).alias("position", "hashtag")).withColumn(
        "position", F.col("position").cast("int")
    )


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each written form of each hashtag."""
    p = inputs.posts(spark, data_dir, ["text"])
    written = p.select(F.explode(extract_written_hashtags("text")).alias("written"))
    return written.groupBy("written").agg(F.count(F.lit(1)).alias("mentions")).select(
        "written", F.lower("written").alias("hashtag"), "mentions"
    )


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per UTC day of posting and language code, with the day's share."""
    p = inputs.posts(spark, data_dir, ["created_at", "lang"])
    counts = p.groupBy(utc_day("created_at").alias("day"), "lang").agg(F.count(F.lit(1)).alias("posts"))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.select("day", "lang", "posts", (F.col("posts") / day_total).alias("share"))


def repeated_texts(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Texts stored verbatim under at least ``min_posts`` distinct post ids."""
    p = inputs.posts(spark, data_dir, ["post_id", "author_id", "created_at", "text"])
    p = p.where(F.col("text").isNotNull() & (F.length("text") > 0))
    return (
        p.groupBy("text")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.min("created_at").alias("first_created_at"),
        )
        .where(F.col("posts") >= min_posts)
    )


def late_posts(spark: SparkSession, data_dir: str, allowance_minutes: int = 10) -> DataFrame:
    """Stored rows a stream with a lateness allowance would drop."""
    p = inputs.posts(spark, data_dir, ["post_id", "received_at", "created_at"])
    return late_rows(p, allowance_micros=allowance_minutes * 60 * 1_000_000)


def posts_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every stored delivery into a posts table keyed by post_id.

    The table lives in a new folder under the checkpoint root; merging is
    idempotent and order-independent, so replaying the same rows changes
    nothing.
    """
    store = posts_table.PostStore(spark, new_work_dir(spark, "posts_dedup_upsert"))
    store.merge(inputs.posts(spark, data_dir))
    return store.posts()


def purge_deleted_posts(posts: LiveTable, notices: DataFrame) -> DataFrame:
    """Remove the posts named by ``notices`` from a stored table; return what was removed for each.

    Only folders that hold such a post are rewritten. Repeating it changes nothing.
    """
    removed = posts.read().select("post_id").join(notices.select("post_id"), "post_id", "left_semi").groupBy("post_id").agg(F.count(F.lit(1)).alias("removed_rows"))
    receipt = notices.join(removed, "post_id", "left").select("post_id", "noticed_at", F.coalesce("removed_rows", F.lit(0)).alias("removed_rows"))
    target = new_work_dir(posts.spark, "purge_receipts")
    receipt.write.parquet(target)  # counted before the rows go
    posts.delete(notices, "post_id")
    return posts.spark.read.schema(receipt.schema).parquet(target)


def deleted_posts_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honour the feed's deletion notices in a table of the stored posts; return the receipt."""
    ensure_json_duplicates_last_wins(spark)
    posts = inputs.posts(spark, data_dir)
    table = LiveTable(spark, new_work_dir(spark, "posts"), posts.schema, "day")
    table.write(posts.select("*", posts_table.posting_day()).hint("rebalance", "day"))
    return purge_deleted_posts(table, feed.deletion_notices(inputs.raw_feed(spark, data_dir, ["received_at", "value"])))
