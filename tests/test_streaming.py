"""Streaming jobs: stream equals batch across restarts, and sink behaviour."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagpulse.operators import aggregates
from tagpulse.operators.units import strict_units
from tagpulse.plans import inputs, streams
from tagpulse.sources.tables import table_path
from tagpulse.streaming import jobs
from tagpulse.streaming.sinks import FirstArrivalSink, ResultTableSink, TopicResultPublisher, form_payload

from .conftest import sortable


def fresh_dir(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_line_stream_equals_batch_across_restarts(spark, sf001):
    lines = spark.read.parquet(table_path(sf001, "relay_lines"))
    landing, work = fresh_dir("landing-"), fresh_dir("work-")
    cuts = [0, 800, 1600, 10**12]
    results = []
    for lo, hi in zip(cuts, cuts[1:]):
        part = lines.where((F.col("line_seq") >= lo) & (F.col("line_seq") < hi))
        part.write.mode("append").parquet(table_path(landing, "relay_lines"))
        store = streams.run_line_topic_sentiment(spark, sf001, work, lines_dir=landing)
        results.append(sortable(store.latest(spark).select(*streams.RESULT).collect()))
    # Restart with nothing new: the result stays.
    store = streams.run_line_topic_sentiment(spark, sf001, work, lines_dir=landing)
    final = sortable(store.latest(spark).select(*streams.RESULT).collect())
    units = strict_units(lines, inputs.dictionary(spark, sf001), inputs.lexicon(spark, sf001), matched_only=True)
    batch = sortable(aggregates.topic_sentiment(units).collect())
    assert final == batch == results[-1]
    counts = [sum(r[2] for r in res) for res in results]
    assert counts == sorted(counts) and counts[0] < counts[-1]


def test_live_job_publishes_a_result_per_batch(spark, sf001):
    lines = spark.read.parquet(table_path(sf001, "relay_lines"))
    landing, work, transport = fresh_dir("landing-"), fresh_dir("work-"), Recorder()
    parts = [lines.where((F.col("line_seq") >= lo) & (F.col("line_seq") < lo + 500)) for lo in (0, 500, 1000)]
    parts[0].write.parquet(table_path(landing, "relay_lines"))
    query, store = streams.start_line_topic_sentiment(spark, sf001, work, lines_dir=landing, transport=transport)
    try:
        query.processAllAvailable()
        for part in parts[1:]:
            part.write.mode("append").parquet(table_path(landing, "relay_lines"))
            query.processAllAvailable()
        durations = [p.durationMs["triggerExecution"] for p in query.recentProgress if p.numInputRows]
    finally:
        query.stop()
    print("milliseconds per batch:", durations)
    assert len(transport.sent) >= 3
    result = sorted(store.latest(spark).collect(), key=lambda r: r.topic)
    assert transport.sent[-1] == form_payload([r.topic for r in result], [r.average_sentiment for r in result])
    units = strict_units(lines.where("line_seq < 1500"), inputs.dictionary(spark, sf001), inputs.lexicon(spark, sf001), matched_only=True)
    assert sortable(store.latest(spark).select(*streams.RESULT).collect()) == sortable(aggregates.topic_sentiment(units).collect())


def test_change_feed_resumes_and_corrects_late_intervals(spark, sf001):
    posts = spark.read.parquet(table_path(sf001, "feed_posts"))
    landing, work = fresh_dir("landing-"), fresh_dir("work-")
    for remainder in (0, 1):  # both runs hold posts of the same intervals
        posts.where(F.pmod("post_id", F.lit(2)) == remainder).write.mode("append").parquet(table_path(landing, "feed_posts"))
        got = sortable(streams.run_topic_sentiment_updates(spark, sf001, work, posts_dir=landing).collect())
    assert got == sortable(streams.stream_topic_sentiment_updates(spark, sf001).collect())
    assert got == sortable(streams.run_topic_sentiment_updates(spark, sf001, work, posts_dir=landing).collect())


def test_new_checkpoint_starts_from_zero(spark, sf001):
    lines = spark.read.parquet(table_path(sf001, "relay_lines"))
    landing = fresh_dir("landing-")
    lines.where(F.col("line_seq") < 500).write.parquet(table_path(landing, "relay_lines"))
    first = streams.run_line_topic_sentiment(spark, sf001, fresh_dir("work-"), lines_dir=landing)
    second = streams.run_line_topic_sentiment(spark, sf001, fresh_dir("work-"), lines_dir=landing)
    assert sortable(first.latest(spark).collect()) == sortable(second.latest(spark).collect())


def test_stream_jobs_equal_batch_jobs(spark, sf001):
    from tagpulse.plans import filters, hashtags, topic_sentiment

    assert sortable(streams.stream_topic_sentiment(spark, sf001).collect()) == sortable(
        topic_sentiment.topic_sentiment_normalized(spark, sf001).collect()
    )
    assert sortable(streams.stream_hashtag_counts(spark, sf001).collect()) == sortable(
        filters.tracked_hashtag_popularity(spark, sf001).collect()
    )
    assert sortable(streams.stream_top_hashtags(spark, sf001).collect()) == sortable(hashtags.top_hashtags(spark, sf001).collect())


def test_event_time_windows_sum_to_totals(spark, sf001):
    from tagpulse.plans import topic_sentiment

    windows = streams.event_time_window_sentiment(spark, sf001)
    per_topic = windows.groupBy("topic").agg(F.sum("sentiment_sum").alias("s"), F.sum("post_count").alias("n"))
    totals = {r.topic: (r.sentiment_sum, r.post_count) for r in topic_sentiment.topic_sentiment_normalized(spark, sf001).collect()}
    assert {r.topic: (r.s, r.n) for r in per_topic.collect()} == totals
    assert windows.where(F.minute("window_start") != 0).count() == 0


def test_stream_dedup_first_arrival(spark, sf001):
    got = streams.stream_dedup_posts(spark, sf001)
    posts = spark.read.parquet(table_path(sf001, "feed_posts"))
    want = posts.groupBy("post_id").agg(F.min("received_at").alias("received_at"))
    assert got.count() == got.select("post_id").distinct().count() == want.count()
    assert sortable(got.select("post_id", "received_at").collect()) == sortable(want.collect())


def test_first_arrival_sink_across_batches_and_replay(spark):
    cols = ["post_id", "created_at", "received_at", "author_id", "lang", "text", "lon", "lat"]
    schema = "post_id long, created_at timestamp, received_at timestamp, author_id long, lang string, text string, lon double, lat double"
    sink = FirstArrivalSink(os.path.join(fresh_dir("dedup-"), "posts"), cols)

    def batch(rows):
        return spark.createDataFrame(rows, schema).withColumn("created_at", F.col("received_at"))

    import datetime as dt

    t0 = dt.datetime(2025, 4, 1, 0, 0, 0)
    first = batch([(1, None, t0 + dt.timedelta(seconds=5), 9, "en", "a", None, None), (1, None, t0, 9, "en", "a", None, None)])
    sink(first, 0)
    later = batch([(1, None, t0 + dt.timedelta(hours=3), 9, "en", "a", None, None), (2, None, t0, 8, "es", "b", 1.0, 2.0)])
    sink(later, 1)
    sink(later, 1)  # a replayed batch
    sink(batch([(3, None, t0 + dt.timedelta(days=2), 7, "en", "c", None, None)]), 2)
    got = sorted((r.post_id, r.received_at) for r in sink.read(spark).collect())
    assert got == [(1, t0), (2, t0), (3, t0 + dt.timedelta(days=2))]


class Recorder:
    def __init__(self, fail=False):
        self.sent = []
        self.fail = fail

    def __call__(self, labels, values):
        if self.fail:
            raise ConnectionError("endpoint down (made up for the test)")
        self.sent.append(form_payload(labels, values))


def result_frame(spark, rows):
    return spark.createDataFrame(rows, "topic string, sentiment_sum long, post_count long, average_sentiment double")


def test_publisher_sends_aligned_snapshot_and_skips_empty(spark):
    transport = Recorder()
    printed = []
    store = ResultTableSink(os.path.join(fresh_dir("results-"), "r"))
    publisher = TopicResultPublisher(transport=transport, store=store, printer=printed.append)
    publisher(result_frame(spark, []), 0)
    assert transport.sent == [] and printed == []
    publisher(result_frame(spark, [("skating", 1, 3, 0.33), ("chess", -2, 3, -0.66)]), 1)
    assert transport.sent == [{"label": "['chess', 'skating']", "data": "[-0.66, 0.33]"}]
    assert len(printed) == 1
    publisher(result_frame(spark, [("skating", 1, 3, 0.33), ("chess", -2, 3, -0.66)]), 1)
    assert store.latest(spark).count() == 2


def test_failing_publish_stops_unless_logging(spark):
    rows = [("chess", 1, 1, 1.0)]
    with pytest.raises(ConnectionError):
        TopicResultPublisher(transport=Recorder(fail=True), printer=None)(result_frame(spark, rows), 0)
    lenient = TopicResultPublisher(transport=Recorder(fail=True), printer=None, on_error="log")
    lenient(result_frame(spark, rows), 0)
    assert lenient.failures == 1


def test_failing_publish_fails_the_stream(spark, sf001):
    with pytest.raises(StreamingQueryException):
        streams.run_line_topic_sentiment(spark, sf001, fresh_dir("work-"), transport=Recorder(fail=True))


def test_raw_feed_stream_equals_normalized_over_accepted(spark, sf001):
    from tagpulse.operators.units import normalized_units
    from tagpulse.plans import feed

    got = sortable(streams.raw_feed_topic_sentiment(spark, sf001).collect())
    texts = feed.json_post_extract(spark, sf001)
    units = normalized_units(texts, inputs.dictionary(spark, sf001), inputs.lexicon(spark, sf001), matched_only=True)
    assert got == sortable(aggregates.topic_sentiment(units).collect())


def test_a_batch_stores_only_the_hours_it_touches(spark, sf001):
    from tagpulse.sources.tables import stream_table

    d = inputs.dictionary(spark, sf001)
    lex = inputs.lexicon(spark, sf001)
    posts = spark.read.parquet(table_path(sf001, "feed_posts"))
    landing, work = fresh_dir("landing-"), fresh_dir("work-")
    # First portion: everything; second portion: a few posts of one topic only.
    posts.write.parquet(table_path(landing, "feed_posts"))
    sink = jobs.hourly_topic_table(os.path.join(work, "hours"), d, lex)

    def run():
        jobs.run_available(stream_table(spark, landing, "feed_posts"), sink, os.path.join(work, "checkpoint"))

    run()
    picked = posts.where(F.lower("text").contains("#kickflip") & ~F.lower("text").contains("#matchday")).limit(5).collect()
    one_topic = spark.createDataFrame(picked, posts.schema)
    expected_topics = {r.topic for r in normalized_units_for(spark, sf001, one_topic).collect()}
    one_topic.write.mode("append").parquet(table_path(landing, "feed_posts"))
    run()
    stored = spark.read.parquet(sink.path)
    last = stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).first()[0])
    assert {r.topic for r in last.collect()} == expected_topics
    totals = sink.current(spark).groupBy("topic").agg(*[F.sum(c).alias(c) for c in ("sentiment_sum", "post_count")])
    both = sortable(aggregates.with_average(totals).select(*streams.RESULT).collect())
    units = normalized_units_for(spark, sf001, posts.unionByName(one_topic))
    assert both == sortable(aggregates.topic_sentiment(units).collect())


def normalized_units_for(spark, data_dir, posts):
    from tagpulse.operators.units import normalized_units

    return normalized_units(posts, inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir), matched_only=True)


def test_http_transport_posts_form_fields(monkeypatch):
    import urllib.parse
    import urllib.request

    from tagpulse.streaming.sinks import http_transport

    seen = []

    class Reply:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout=None):
        seen.append((request.full_url, request.get_method(), urllib.parse.parse_qs(request.data.decode())))
        return Reply()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The address is made up for the test; nothing is contacted.
    http_transport("http://dashboard.invalid/updateData")(["chess", "rowing"], [0.5, -0.25])
    assert seen == [
        ("http://dashboard.invalid/updateData", "POST", {"label": ["['chess', 'rowing']"], "data": ["[0.5, -0.25]"]})
    ]


def test_push_snapshots_in_order(spark, sf001):
    from tagpulse.plans import history
    from tagpulse.streaming.sinks import push_snapshots

    snaps = history.dashboard_snapshot_feed(spark, sf001).where(F.dayofmonth("batch_start") == 3)
    transport = Recorder()
    counts = push_snapshots(snaps, transport)
    rows = snaps.orderBy("batch_start").collect()
    assert counts == {"pushed": len(rows), "failed": 0}
    assert transport.sent == [form_payload(r.labels, r.values) for r in rows]
    everything = Recorder()
    assert history.dashboard_snapshot_feed(spark, sf001, transport=everything).count() == len(everything.sent)
    with pytest.raises(ConnectionError):
        push_snapshots(snaps, Recorder(fail=True))
    assert push_snapshots(snaps, Recorder(fail=True), on_error="log") == {"pushed": 0, "failed": len(rows)}


def test_hashtag_dashboard_does_not_depend_on_batches(spark, sf0001):
    raw = spark.read.parquet(table_path(sf0001, "feed_raw"))
    whole = sortable(streams.live_hashtag_dashboard(spark, sf0001).collect())
    landing, work, transport = fresh_dir("landing-"), fresh_dir("work-"), Recorder()
    middle = raw.agg(F.expr("percentile_disc(0.5) within group (order by raw_id)")).first()[0]
    for part in (raw.where(F.col("raw_id") < middle), raw.where(F.col("raw_id") >= middle)):
        part.write.mode("append").parquet(table_path(landing, "feed_raw"))
        cut = streams.run_hashtag_dashboard(spark, sf0001, work, feed_dir=landing, transport=transport)
    assert whole and sortable(cut.collect()) == whole
    last = max(cut.collect(), key=lambda r: r.batch_start)
    assert transport.sent[-1] == form_payload(last.labels, last["values"])
    assert len(transport.sent) >= len(whole)


def test_hashtag_dashboard_equals_brute_force(spark, odd):
    import datetime as dt
    import json

    from . import brute

    s = spark.read.parquet(f"{odd}/subscriptions.parquet").where("sub_id = 101").first()
    tracked = {t.lower() for t in s.track}
    counts, snapshots = {}, {}
    for r in spark.read.parquet(f"{odd}/feed_raw.parquet").orderBy("received_at").collect():
        try:
            post = json.loads(r.value)
        except ValueError:
            continue
        if not isinstance(post, dict) or not isinstance(post.get("text"), str) or post.get("lang") not in s.languages:
            continue
        tags = brute.hashtags(post["text"])
        lon, lat = ((post.get("coordinates") or {}).get("coordinates") or [None, None])[:2]
        inside = s.box is not None and lon is not None and lat is not None and s.box.west <= lon <= s.box.east and s.box.south <= lat <= s.box.north
        if not (tracked & set(tags) or inside):
            continue
        for t in tags:
            if t in tracked:
                counts[t] = counts.get(t, 0) + 1
        start = r.received_at.replace(microsecond=0)
        if counts:
            snapshots[start - dt.timedelta(seconds=start.second % 2)] = (sorted(counts), [counts[t] for t in sorted(counts)])
    got = {r.batch_start: (r.labels, r["values"]) for r in streams.live_hashtag_dashboard(spark, odd).collect()}
    assert got == snapshots


def test_alarms_equal_brute_force(spark, sf0001):
    from statistics import fmean, pvariance

    from tagpulse.plans import topic_sentiment

    posts = spark.read.parquet(table_path(sf0001, "feed_posts"))
    hours = {}
    for r in topic_sentiment.rule_based_units(spark, posts, sf0001, keep=[F.floor(F.unix_timestamp("created_at") / 3600).alias("hour")]).collect():
        hours.setdefault((r.hour, r.topic), []).append(r.polarity)
    expected = {}
    for (hour, topic), own in hours.items():
        before = [p for h in range(hour - 24, hour) for p in hours.get((h, topic), [])]
        shift = None
        if before and pvariance(before):
            shift = (fmean(own) - fmean(before)) / (pvariance(before) * (1 / len(own) + 1 / len(before))) ** 0.5
        expected[hour, topic] = (len(own), shift if shift is None else pytest.approx(shift, abs=1e-9), shift is not None and abs(shift) >= 3)
    found = streams.topic_sentiment_alarm(spark, sf0001).select(F.floor(F.unix_timestamp("window_start") / 3600).alias("hour"), "topic", "post_count", "shift", "alarm")
    assert {(r.hour, r.topic): (r.post_count, r["shift"], r.alarm) for r in found.collect()} == expected
