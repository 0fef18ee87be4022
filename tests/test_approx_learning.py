"""Sketches, samples and learned models checked against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.heavy_hitters import heavy_hitters
from tagpulse.operators.learning import induce_valences
from tagpulse.operators.lookups import Lexicon
from tagpulse.plans import approx, hashtags, learning, topic_sentiment


def test_heavy_hitters_bounds_on_skewed_data(spark):
    # One tag holds a third of all occurrences, a few hold 1-3%, a long tail the rest.
    rows = ["#hot"] * 30000 + ["#warm"] * 3000 + ["#mild"] * 1200 + ["#edge"] * 600
    rows += [f"#t{i % 5000}" for i in range(55200)]
    occ = spark.createDataFrame([(r,) for r in rows], "hashtag string").repartition(16)
    m = len(rows)
    got = {r.hashtag: r.mentions_estimate for r in heavy_hitters(occ).collect()}
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    for tag, n in exact.items():
        if n >= 0.01 * m:
            assert tag in got
        if n < 0.005 * m:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.005 * m


def test_heavy_hitters_on_feed(spark, sf001):
    got = {r.hashtag: r.mentions_estimate for r in approx.approx_hashtag_heavy_hitters(spark, sf001).collect()}
    exact = {r.hashtag: r.mentions for r in hashtags.hashtag_counts(spark, sf001).collect()}
    m = sum(exact.values())
    assert {t for t, n in exact.items() if n >= 0.01 * m} <= set(got)
    assert all(exact[t] >= 0.005 * m and abs(e - exact[t]) <= 0.005 * m for t, e in got.items())


def test_distinct_estimates_within_five_percent(spark, sf001):
    from tagpulse.functions.text import extract_hashtags
    from tagpulse.functions.timeutil import utc_day

    est = {r.day: r.distinct_hashtags for r in approx.approx_distinct_hashtags_daily(spark, sf001).collect()}
    posts = spark.read.parquet(f"{sf001}/feed_posts.parquet")
    exact = posts.select(utc_day("created_at").alias("day"), F.explode(extract_hashtags("text")).alias("h")).groupBy("day").agg(
        F.count_distinct("h").alias("n")
    )
    for r in exact.collect():
        assert abs(est[r.day] - r.n) <= 0.05 * r.n


def test_quantiles_are_scores_at_the_right_rank(spark, sf001):
    from tagpulse.operators.units import normalized_units
    from tagpulse.plans import inputs

    q = {r.topic: r for r in approx.approx_sentiment_quantiles(spark, sf001).collect()}
    units = normalized_units(spark.read.parquet(f"{sf001}/feed_posts.parquet"), inputs.dictionary(spark, sf001), inputs.lexicon(spark, sf001), matched_only=True)
    scores = {}
    for r in units.select("topic", "score").collect():
        scores.setdefault(r.topic, []).append(r.score)
    for topic, values in scores.items():
        values.sort()
        n = len(values)
        assert q[topic].units == n
        for p, got in ((0.5, q[topic].p50), (0.9, q[topic].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a score of the topic"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_per_topic(spark, sf001):
    sample = approx.sampled_posts_per_topic(spark, sf001, k=50, seed=7)
    again = approx.sampled_posts_per_topic(spark, sf001, k=50, seed=7)
    rows = sample.collect()
    assert sorted(rows) == sorted(again.collect())
    from tagpulse.plans import topics

    assigned = topics.topic_assign_normalized(spark, sf001).where(F.col("topic").isNotNull())
    per_topic = {r.topic: r.n for r in assigned.groupBy("topic").agg(F.count_distinct("post_id").alias("n")).collect()}
    counts = {}
    for r in rows:
        counts[r.topic] = counts.get(r.topic, 0) + 1
    assert counts == {t: min(50, n) for t, n in per_topic.items()}
    truth = {(r.post_id, r.topic) for r in assigned.select("post_id", "topic").collect()}
    assert all((r.post_id, r.topic) in truth for r in rows)


def test_classifier_held_out_accuracy(spark, sf001):
    pred = learning.topic_classifier(spark, sf001)
    held = pred.where(F.col("labelled_topic").isNotNull() & (F.pmod("post_id", F.lit(7)) == 0))
    acc = held.agg(F.avg((F.col("labelled_topic") == F.col("predicted_topic")).cast("double"))).first()[0]
    assert acc >= 0.4
    assert pred.where(F.col("predicted_topic").isNull()).count() == 0


def test_lexicon_induction_brute_force(spark):
    lex = Lexicon(spark.createDataFrame([("love", 3.0), ("hate", -3.0), ("good", 2.0)], "word string, valence double"))
    # Short posts made up for the test.
    texts = ["zorb love"] * 6 + ["zorb good good"] * 4 + ["blip hate"] * 10 + ["zorb blip"] * 5 + [None, ""]
    posts = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r for r in induce_valences(posts, lex, min_posts=5, prior_posts=5.0).collect()}
    assert set(got) == {"zorb", "blip"}
    assert got["zorb"].posts == 10 and got["zorb"].mean_context_valence == pytest.approx((6 * 3.0 + 4 * 2.0) / 10)
    assert got["zorb"].valence == round((6 * 3.0 + 4 * 2.0) / 15 * 4) / 4
    assert got["blip"].valence < 0 < got["zorb"].valence


def test_lexicon_induction_on_feed(spark, sf001):
    out = learning.lexicon_induction(spark, sf001)
    words = {r.word for r in spark.read.parquet(f"{sf001}/lexicon.parquet").collect()}
    rows = out.collect()
    assert rows and all(r.word not in words and r.posts >= 20 and -4 <= r.valence <= 4 for r in rows)


def test_deduplicated_ignores_extra_copies(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/feed_posts.parquet")
    folder = tmp_path / "copies"
    folder.mkdir()
    for name in ["topic_tags", "lexicon"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    posts.unionByName(posts.limit(500)).write.parquet(str(folder / "feed_posts.parquet"))
    a = sorted(topic_sentiment.topic_sentiment_deduplicated(spark, sf001).collect())
    b = sorted(topic_sentiment.topic_sentiment_deduplicated(spark, str(folder)).collect())
    assert a == b


def test_distinct_authors_within_five_percent(spark, sf001):
    from tagpulse.plans import topics

    est = {r.topic: r.authors for r in approx.approx_distinct_authors_per_topic(spark, sf001).collect()}
    assigned = topics.topic_assign_normalized(spark, sf001).where(F.col("topic").isNotNull())
    posts = spark.read.parquet(f"{sf001}/feed_posts.parquet").select("post_id", "received_at", "author_id")
    exact = assigned.join(posts, ["post_id", "received_at"]).groupBy("topic").agg(F.count_distinct("author_id").alias("n"))
    rows = exact.collect()
    assert {r.topic for r in rows} == set(est)
    for r in rows:
        assert abs(est[r.topic] - r.n) <= 0.05 * r.n
