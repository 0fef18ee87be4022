"""Raw feed messages: acceptance, reasons and typed fields."""

from pyspark.sql import functions as F

from tagpulse.session import ensure_json_duplicates_last_wins
from tagpulse.sources import feed

# Messages made up for the test, in the shapes a live feed delivers.
MESSAGES = [
    ('{"text":"hi #mlb"}', None),
    ('{"text":""}', None),
    ('{"text":"a","text":"b"}', None),
    ('  {"text":"spaced"}\r', None),
    ('{"limit":{"track":3}}', "notice"),
    ('{"delete":{"status":{"id":1}}}', "notice"),
    ('{"id":5}', "no_text"),
    ('{"text":', "not_json"),
    ("{'text':'q'}", "not_json"),
    ("﻿{\"text\":\"x\"}", "not_json"),
    ("", "not_json"),
    ('{"text":"z"} trailing', "not_json"),
    ('[{"text":"x"}]', "not_object"),
    ("42", "not_object"),
    ('{"text":null}', "text_not_string"),
    ('{"text":42}', "text_not_string"),
    ('{"text":{"a":1}}', "text_not_string"),
    ('{"text":true}', "text_not_string"),
    ('{"text":["a"]}', "text_not_string"),
    ('{"text":1,"text":"last wins"}', None),
]


def raw_frame(spark):
    rows = [(i, v) for i, (v, _) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "raw_id long, value string").withColumn("received_at", F.current_timestamp())


def test_reasons(spark):
    ensure_json_duplicates_last_wins(spark)
    got = {r.raw_id: r.reason for r in feed.with_reason(raw_frame(spark)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(MESSAGES)}


def test_accepted_text_as_is(spark):
    ensure_json_duplicates_last_wins(spark)
    got = {r.raw_id: r.text for r in feed.accepted_texts(raw_frame(spark)).collect()}
    assert got == {0: "hi #mlb", 1: "", 2: "b", 3: "spaced", 19: "last wins"}


def test_relay_forward_lines_and_counts(spark):
    ensure_json_duplicates_last_wins(spark)
    raw = spark.createDataFrame([(1, '{"text":"a\\nb"}'), (2, '{"text":""}'), (3, "bad")], "raw_id long, value string")
    lines, obs = feed.relay_forward(raw)
    got = sorted((r.raw_id, r.line_no, r.line) for r in lines.collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, 0, "")]
    assert obs.get == {"accepted": 2, "rejected": 1}


def test_typed_posts(spark):
    ensure_json_duplicates_last_wins(spark)
    value = (
        '{"created_at":"Tue Apr 01 00:58:45 +0000 2025","id":123,"text":"short…","truncated":true,'
        '"extended":{"full_text":"the whole text"},"user":{"id":77,"screen_name":"x"},'
        '"coordinates":{"type":"Point","coordinates":[-3.5,40]},"lang":"es"}'
    )
    odd = '{"created_at":"not a date","id":"123","text":"t","user":{"id":1.5},"coordinates":null,"lang":7}'
    raw = spark.createDataFrame([(1, value), (2, odd)], "raw_id long, value string").withColumn("received_at", F.current_timestamp())
    rows = {r.raw_id: r for r in feed.typed_posts(raw).collect()}
    good = rows[1]
    assert (good.post_id, good.author_id, good.lang, good.text, good.full_text) == (123, 77, "es", "short…", "the whole text")
    assert (good.lon, good.lat) == (-3.5, 40.0)
    assert good.created_at.isoformat().startswith("2025-04-01T00:58:45")
    bad = rows[2]
    assert (bad.post_id, bad.author_id, bad.lang, bad.created_at, bad.lon, bad.full_text) == (None, None, None, None, None, "t")


def test_reject_counts_on_stored_feed(spark, sf001):
    from tagpulse.plans import feed as feed_jobs

    counts = {r.reason: r.messages for r in feed_jobs.malformed_skip(spark, sf001).collect()}
    accepted = feed_jobs.json_post_extract(spark, sf001).count()
    total = spark.read.parquet(f"{sf001}/feed_raw.parquet").count()
    assert set(counts) <= {"not_json", "not_object", "notice", "no_text", "text_not_string"}
    assert accepted + sum(counts.values()) == total
