"""Lookup tables of any size give the same results through the same join."""

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags
from tagpulse.operators import aggregates, filters, matching
from tagpulse.operators.lookups import Lexicon, Modifiers, TopicDictionary
from tagpulse.operators.units import normalized_units
from tagpulse.plans import reports, streams, topic_sentiment

from .conftest import sortable

MANY = 2_000_000


@pytest.fixture(scope="module")
def large(spark, sf0001, tmp_path_factory):
    """The stored posts with two million further words and tags, which no post holds."""
    target = str(tmp_path_factory.mktemp("large"))
    ids = spark.range(MANY)
    more = {
        "lexicon": ids.select(F.concat(F.lit("zz"), "id").alias("word"), F.lit(1.0).alias("valence")),
        "topic_tags": ids.select(F.lit("chess").alias("topic"), F.lit(3).alias("priority"), F.concat(F.lit("#zz"), "id").alias("tag")),
    }
    for name in ("feed_posts", "valence_modifiers", "subscriptions", *more):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.unionByName(more[name]) if name in more else table).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [topic_sentiment.topic_sentiment_normalized, topic_sentiment.topic_sentiment_rule_based, streams.stream_topic_sentiment], ids=lambda j: j.__name__)
def test_two_million_entries_change_nothing(spark, sf0001, large, job):
    assert sortable(job(spark, large).collect()) == sortable(job(spark, sf0001).collect())


def test_shuffled_join_equals_broadcast_join(spark, odd):
    tags, words, posts = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("topic_tags", "lexicon", "feed_posts"))

    def units():
        return sortable(normalized_units(posts, TopicDictionary(tags), Lexicon(words), keep=["post_id"]).collect())

    broadcast = units()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert units() == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_long_tables_equal_short_ones(spark, odd, monkeypatch):
    posts, tags, words, more = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("feed_posts", "topic_tags", "lexicon", "valence_modifiers"))

    def units(matched_only):
        found = normalized_units(posts, TopicDictionary(tags), Lexicon(words), keep=["post_id"], matched_only=matched_only, modifiers=Modifiers(more))
        return sortable(found.collect())

    short = units(True), units(False)
    monkeypatch.setattr(matching, "SHORT", 0)
    assert (units(True), units(False)) == short


def test_short_tables_leave_few_tokens_to_join(spark, sf0001):
    plan = topic_sentiment.topic_sentiment_rule_based(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    join = plan.index("Join [list")
    assert "INSET" in plan[join:]


@pytest.mark.parametrize("job", [reports.topic_head_to_head, topic_sentiment.topic_sentiment_rule_based], ids=lambda j: j.__name__)
def test_only_known_tokens_of_posts_with_a_topic_become_rows(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    [tokens] = [line for line in plan if "Generate posexplode" in line]
    assert "INSET" in tokens
    assert any("Filter exists(regexp_extract_all" in line and "INSET" in line for line in plan)


def test_texts_do_not_travel_with_the_tokens(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/feed_posts.parquet")
    tags, words = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("topic_tags", "lexicon"))
    units = aggregates.topic_sentiment(normalized_units(posts, TopicDictionary(tags), Lexicon(words), matched_only=True))
    plan = units._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Aggregate(keys=[_unit" in line]
    assert exchanges and not any("text#" in line or "_cleaned#" in line for line in exchanges)


def test_ten_thousand_subscriptions(spark, sf0001):
    """Made-up subscriptions: each tracks one tag, has one box, both or neither."""
    posts = spark.read.parquet(f"{sf0001}/feed_posts.parquet")
    box = F.struct(*[x.cast("double").alias(n) for n, x in (("west", F.col("id") % 360 - 180), ("south", F.col("id") % 170 - 85), ("east", F.col("id") % 360 - 165), ("north", F.col("id") % 170 - 70))])
    subs = spark.range(10_000).select(
        F.col("id").alias("sub_id"),
        F.when(F.col("id") % 3 == 0, F.array(F.lit("#MatchDay"))).when(F.col("id") % 3 == 1, F.array()).alias("track"),
        F.when(F.col("id") % 2 == 0, box).alias("box"),
        F.array(F.when(F.col("id") % 5 == 0, "es").otherwise("en")).alias("languages"),
    )
    got = filters.passing_subscriptions(posts, subs).groupBy("sub_id").count().where(F.col("sub_id") % 997 < 3)
    tagged = F.array_contains(extract_hashtags("text"), "#matchday")
    expected = {}
    for s in subs.where(F.col("sub_id") % 997 < 3).collect():
        ways = [tagged] if s.track else []
        ways += [F.col("lon").between(s.box.west, s.box.east) & F.col("lat").between(s.box.south, s.box.north)] if s.box else []
        test = F.lit(not ways)
        for way in ways:
            test = test | F.coalesce(way, F.lit(False))
        n = posts.where(F.col("lang").isin(s.languages) & test).count()
        expected |= {s.sub_id: n} if n else {}
    assert {r["sub_id"]: r["count"] for r in got.collect()} == expected
