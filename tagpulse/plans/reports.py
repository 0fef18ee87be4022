"""Reports that combine hashtags, people and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags, truncated_average
from tagpulse.functions.timeutil import utc_day
from tagpulse.operators.pairs import unordered_pairs
from tagpulse.operators.units import normalized_units
from tagpulse.plans import inputs
from tagpulse.plans.topic_sentiment import rule_based_units
from tagpulse.session import new_work_dir

BASELINE_DAYS = 7


def first_received(rows: DataFrame) -> DataFrame:
    """One row per post_id, the one received first."""
    values = [c for c in rows.columns if c not in ("post_id", "received_at")]
    return rows.groupBy("post_id").agg(F.min_by(F.struct(*values), "received_at").alias("_first")).select("post_id", "_first.*")


def rising_hashtags(uses: DataFrame, k: int) -> DataFrame:
    """The k hashtags of each day that more accounts than usual took up: day, rank, hashtag, accounts and rise.

    ``uses`` holds day, hashtag and author_id. An account counts once a day,
    however often it repeats a hashtag; ``rise`` compares a day's accounts with
    those of the seven days before.
    """
    accounts = uses.distinct().groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("accounts"))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    earlier = F.coalesce(F.sum("accounts").over(before), F.lit(0))
    rising = accounts.withColumn("rise", (BASELINE_DAYS * F.col("accounts")).cast("double") / (BASELINE_DAYS + earlier))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("accounts"), "hashtag")
    return rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def daily_trend_digest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What more people than usual took up each day, how they feel about it, what goes with it and where it began.

    Only the posts of the reported hashtags are scored. The report is stored in
    files, one folder per day, and read back.
    """
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "created_at", "author_id", "text"])
    tags = F.array_distinct(extract_hashtags("text"))
    tagged = first_received(posts.select("post_id", "received_at", "created_at", "author_id", tags.alias("tags")))
    uses = tagged.select("post_id", "created_at", utc_day("created_at").alias("day"), "author_id", "tags", F.explode("tags").alias("hashtag"))
    top = rising_hashtags(uses.select("day", "hashtag", "author_id"), k)

    reported = uses.join(top.select("day", "hashtag"), ["day", "hashtag"])
    wanted = posts.join(reported.select("post_id").distinct(), "post_id", "left_semi")
    lookups = {"lexicon": inputs.lexicon(spark, data_dir), "modifiers": inputs.modifiers(spark, data_dir)}
    scored = first_received(normalized_units(wanted, None, keep=["post_id", "received_at"], **lookups).drop("score"))
    once = reported.join(scored, "post_id")
    facts = once.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("polarity").alias("total"), F.min_by("post_id", F.struct("created_at", "post_id")).alias("first_post_id")
    )
    others = once.select("day", "hashtag", F.explode("tags").alias("other")).where(F.col("other") != F.col("hashtag"))
    shared = others.groupBy("day", "hashtag", "other").agg(F.count(F.lit(1)).alias("n"))
    related = shared.groupBy("day", "hashtag").agg(F.min_by("other", F.struct(-F.col("n"), "other")).alias("related_hashtag"))

    report = top.join(facts, ["day", "hashtag"]).join(related, ["day", "hashtag"], "left")
    columns = ["day", "rank", "hashtag", "accounts", "posts", "rise", "average_sentiment", "related_hashtag", "first_post_id"]
    report = report.withColumn("average_sentiment", truncated_average("total", "posts")).select(*columns)
    target = new_work_dir(spark, "daily_trend_digest")
    report.repartition("day").write.partitionBy("day").parquet(target)
    return spark.read.schema(report.schema).parquet(target).select(*columns)


def topic_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two topics: how many accounts post about both, and how many speak more kindly of either.

    Every account weighs the same, and every post counts once. Means are
    compared as fractions, so equal ones prefer neither.
    """
    posts = inputs.posts(spark, data_dir, ["post_id", "received_at", "author_id", "text"])
    units = rule_based_units(spark, posts, data_dir, keep=["post_id", "received_at", "author_id"]).drop("score")
    first = inputs.posts(spark, data_dir, ["post_id", "received_at"]).groupBy("post_id").agg(F.min("received_at").alias("received_at"))
    # Only posts with a topic are scored; a later delivery with one does not count.
    once = units.join(first, ["post_id", "received_at"]).dropDuplicates(["post_id"])
    felt = once.groupBy("author_id", "topic").agg(F.sum("polarity").alias("total"), F.count(F.lit(1)).alias("n"))
    topics = felt.groupBy("author_id").agg(F.array_sort(F.collect_list(F.struct("topic", "total", "n"))).alias("topics"))  # one entry per topic
    pairs = topics.select(F.explode(unordered_pairs(F.col("topics"))).alias("p"))
    ahead = F.col("p.a.total") * F.col("p.b.n") - F.col("p.b.total") * F.col("p.a.n")
    return pairs.groupBy(F.col("p.a.topic").alias("topic_a"), F.col("p.b.topic").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(ahead > 0).alias("prefer_a"), F.count_if(ahead < 0).alias("prefer_b")
    )
