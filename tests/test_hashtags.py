"""Hashtag counts and subscriptions on a few rows worked out by hand."""

from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags
from tagpulse.operators.filters import passing_subscriptions, subscription_test_counts
from tagpulse.operators.lookups import load_subscriptions
from tagpulse.operators.ranking import top_k
from tagpulse.plans.hashtags import cooccurrence_edges
from tagpulse.sources.tables import read_spread


def test_counts_include_repeats_and_ties_go_by_name(spark):
    posts = spark.createDataFrame([("#Chess and #chess",), ("#rowing!",), ("#judo #rowing",), ("no tag",), (None,)], "text string")
    counts = posts.select(F.explode(extract_hashtags("text")).alias("hashtag")).groupBy("hashtag").agg(F.count("*").alias("mentions"))
    assert {r.hashtag: r.mentions for r in counts.collect()} == {"#chess": 2, "#rowing": 2, "#judo": 1}
    assert [(r.rank, r.hashtag) for r in top_k(counts, 2).orderBy("rank").collect()] == [(1, "#chess"), (2, "#rowing")]


def test_only_tables_smaller_than_a_split_are_shared_out(spark, tmp_path):
    spark.range(10).coalesce(1).write.parquet(str(tmp_path / "few.parquet"))
    assert read_spread(spark, str(tmp_path), "few").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    try:
        assert "Exchange" not in read_spread(spark, str(tmp_path), "few")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_subscription_needs_language_and_tag_or_box(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/subscriptions.parquet")
    first = load_subscriptions(table)[0]
    assert first.languages and first.track
    language, tag = first.languages[0], first.track[0]
    posts = spark.createDataFrame(
        [(1, language, f"on {tag.upper()} today"), (2, language, "no tag"), (3, "zz", f"on {tag}"), (4, None, tag), (5, language, None)],
        "post_id long, lang string, text string",
    ).select("post_id", F.current_timestamp().alias("received_at"), "lang", "text", F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"))
    assert [r.post_id for r in passing_subscriptions(posts, table.where(F.col("sub_id") == first.sub_id)).collect()] == [1]
    counts = subscription_test_counts(posts, [first]).first()
    assert (counts.language_kept, counts.track_kept, counts.box_kept, counts.kept) == (3, 3, 0, 1)


def test_pairs_count_each_post_once_whatever_its_copies_hold(spark):
    posts = spark.createDataFrame(
        [(1, "#b #a #c"), (1, "#b #a #c"), (1, "#A #b #d"), (2, "#a #b #a"), (3, "#a"), (3, "#b"), (4, None), (5, ""), (None, "#x #y"), (None, "#a #b")],
        "post_id long, text string",
    )
    edges = cooccurrence_edges(posts)
    assert edges.columns == ["hashtag_a", "hashtag_b", "posts"]
    assert sorted(map(tuple, edges.collect())) == [
        ("#a", "#b", 2), ("#a", "#c", 1), ("#a", "#d", 1), ("#b", "#c", 1), ("#b", "#d", 1), ("#x", "#y", 0),
    ]
    assert cooccurrence_edges(posts.limit(0)).collect() == []


def test_posts_are_shuffled_before_their_pairs_are_listed(spark):
    posts = spark.createDataFrame([(1, "#a #b")], "post_id long, text string")
    plan = cooccurrence_edges(posts)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and "hashpartitioning(post_id" in shuffles[1] and "post_id" not in shuffles[0]
