"""Inputs without a match, large lookup tables, and messages at the edge of validity."""

import datetime as dt
import io
import urllib.error

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.feedjson import reject_reason
from tagpulse.operators import graph, history as hist, learning, topics
from tagpulse.operators.lookups import Lexicon, Modifiers
from tagpulse.plans import feed, graph as graph_jobs, history, learning as learning_jobs, posts, reports, streams, topics as topics_jobs
from tagpulse.streaming import sinks


@pytest.fixture(scope="module")
def no_match(spark, sf0001, tmp_path_factory):
    """Tables whose posts, lines and messages match nothing."""
    target = str(tmp_path_factory.mktemp("no-match"))
    for name, column, value in [("feed_posts", "text", "plain words"), ("relay_lines", "line", "plain words"), ("feed_raw", "value", "{")]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(20).withColumn(column, F.lit(value)).coalesce(1).write.parquet(f"{target}/{name}.parquet")
    for name in ("topic_tags", "lexicon", "valence_modifiers", "subscriptions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize(
    "job",
    [
        streams.line_stream_topic_sentiment, streams.raw_feed_topic_sentiment, streams.stream_topic_sentiment,
        streams.stream_top_hashtags, streams.stream_hashtag_counts, streams.event_time_window_sentiment,
        streams.live_hashtag_dashboard, streams.topic_sentiment_alarm, topics_jobs.topic_sentiment_drivers, posts.deleted_posts_purge,
        reports.daily_trend_digest, reports.topic_head_to_head, feed.raw_feed_ingest, history.result_history, history.latest_snapshot, history.offline_report, graph_jobs.tag_rank,
    ],
    ids=lambda job: job.__name__,
)
def test_no_match_gives_no_rows(spark, no_match, job):
    rows = job(spark, no_match).collect()
    assert all(r["mentions"] == 0 for r in rows) if job is streams.stream_hashtag_counts else rows == []


def test_replaying_one_interval_changes_only_its_rows(spark, tmp_path):
    at = [dt.datetime(2025, 4, 1, 10, 0, 2 * i) for i in range(3)]
    schema = "batch_start timestamp, topic string, sentiment_sum long, post_count long, average_sentiment double"
    table = hist.HistoryTable(spark, str(tmp_path / "history"))
    table.write(spark.createDataFrame([(t, "chess", 1, 1, 1.0) for t in at], schema))
    table.write(spark.createDataFrame([(at[1], "chess", 5, 6, 0.83)], schema))
    assert sorted((r["batch_start"], r["sentiment_sum"]) for r in table.read().collect()) == [(at[0], 1), (at[1], 5), (at[2], 1)]


def test_exactly_one_json_value(spark):
    expected = {
        '{"text":"a"}': None,
        ' {"text":"a"}\r': None,
        '{"text":"a"}{"text":"b"}': "not_json",
        '{"text":"a"} x}': "not_json",
        '{"text":"a"},{"text":"b"}': "not_json",
        '{"text":"a"}],"x":[{}': "not_json",
        '{"text":"a"}],"v":[1': "not_json",
        '{"text":"a"}},{"x":{}': "not_json",
        "1 2": "not_json",
        "": "not_json",
        "[1]": "not_object",
        "null": "not_object",
    }
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(v,) for v in expected], "value string").select("value", reject_reason("value").alias("why")).collect()
    assert {r["value"]: r["why"] for r in rows} == expected


def test_without_labelled_posts_the_first_topic_is_predicted(spark, no_match):
    rows = learning_jobs.topic_classifier(spark, no_match).collect()
    assert {(r["labelled_topic"], r["predicted_topic"]) for r in rows} == {(None, "cycling")}


def test_a_stopped_job_without_a_match_resumes(spark, no_match, tmp_path):
    for _ in range(2):
        store = streams.run_line_topic_sentiment(spark, no_match, str(tmp_path))
        assert store.latest(spark).collect() == []


def test_tag_with_a_space_is_never_live(spark):
    tags = spark.createDataFrame([("#new york",), ("#newyork",)], "tag string")
    assert [r[0] for r in tags.select(topics.strict_live("tag")).collect()] == [False, True]


def test_a_word_may_be_booster_and_dampener(spark):
    table = spark.createDataFrame([("so", "booster", 0.3), ("so", "dampener", -0.3)], "word string, kind string, weight double")
    assert Modifiers(table).words().first().degree == -0.3


def test_induced_words_lose_their_punctuation(spark):
    posts = spark.createDataFrame([("good wow!",), ("good, good wow",)], "text string")
    lexicon = Lexicon(spark.createDataFrame([("good", 2.0)], "word string, valence double"))
    rows = learning.induce_valences(posts, lexicon, min_posts=2).collect()
    assert [(r["word"], r["posts"]) for r in rows] == [("wow", 2)]


def test_every_post_gets_a_predicted_topic(spark):
    schema = "post_id long, labelled_topic string, features_text array<string>"
    train = spark.createDataFrame([(1, "chess", ["pawn"]), (2, "rowing", ["oar"])], schema)
    posts = spark.createDataFrame([(3, "surfing", ["wave"]), (4, None, ["pawn"]), (5, "rowing", ["oar"])], schema)
    rows = learning.predict_topics(learning.train_topic_classifier(train), posts).collect()
    assert len(rows) == 3 and {r["post_id"]: r["predicted_topic"] for r in rows if r["post_id"] > 3} == {4: "chess", 5: "rowing"}


def test_an_error_reply_of_the_dashboard_is_ignored(monkeypatch):
    def refuse(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 500, "error", {}, io.BytesIO())

    monkeypatch.setattr("urllib.request.urlopen", refuse)
    sinks.http_transport("http://dashboard.invalid/update")(["chess"], [1.0])


def test_long_chains_are_one_component(spark):
    chain = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    arcs = chain.unionByName(chain.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    assert {r["label"] for r in graph.connected_components(arcs).collect()} == {0}
