"""Reports and the purge of deleted posts against plain-Python restatements."""

import datetime as dt
import json
from collections import Counter, defaultdict
from math import trunc

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import posts as post_jobs
from tagpulse.plans import reports, topics
from tagpulse.sources.live_table import LiveTable

from . import brute
from .conftest import sortable


@pytest.fixture(scope="module")
def scored(spark, odd):
    """Every stored row with its topic, lexicon words and rule-based polarity."""
    _, tags = brute.dictionaries(spark, odd)
    lexicon, kinds = brute.lexicon(spark, odd), brute.modifiers(spark, odd)
    rows = []
    for r in spark.read.parquet(f"{odd}/feed_posts.parquet").collect():
        score = brute.rule_score(r.text, lexicon, kinds)
        polarity = None if score is None else (score > 0) - (score < 0)
        rows.append((r, brute.normalized_topic(r.text, tags), polarity))
    return sorted(rows, key=lambda x: x[0].received_at, reverse=True), lexicon  # so that a dict keeps the first received


def test_sentiment_drivers(spark, odd, scored):
    rows, lexicon = scored
    expected = defaultdict(lambda: [0, set(), 0.0])
    for r, topic, _ in rows:
        for token in brute.clean(r.text or "").split(" ") if topic else []:
            low = token.lower()
            word = low if low in lexicon else low.strip(brute.ASCII_PUNCT)
            if token and word in lexicon:
                entry = expected[topic, word]
                entry[0] += 1
                entry[1].add(r.post_id)
                entry[2] += lexicon[word]
    got = {(r.topic, r.word): (r.occurrences, r.posts, r.contribution) for r in topics.topic_sentiment_drivers(spark, odd).collect()}
    assert got == {k: (n, len(ids), total) for k, (n, ids, total) in expected.items()}


def test_head_to_head(spark, odd, scored):
    felt = defaultdict(lambda: defaultdict(list))
    for r, topic, polarity in {r.post_id: (r, t, p) for r, t, p in scored[0]}.values():
        if topic:
            felt[r.author_id][topic].append(polarity)
    expected = defaultdict(lambda: [0, 0, 0])
    for by_topic in felt.values():
        names = sorted(by_topic)
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                ahead = sum(by_topic[a]) * len(by_topic[b]) - sum(by_topic[b]) * len(by_topic[a])
                expected[a, b][0] += 1
                expected[a, b][1] += ahead > 0
                expected[a, b][2] += ahead < 0
    got = {(r.topic_a, r.topic_b): [r.accounts, r.prefer_a, r.prefer_b] for r in reports.topic_head_to_head(spark, odd).collect()}
    assert got == expected


def test_head_to_head_takes_the_first_delivery(spark, sf0001, tmp_path):
    """Made-up posts: the second one only has a topic in its later delivery."""
    rows = spark.read.parquet(f"{sf0001}/topic_tags.parquet").orderBy("priority").collect()
    one, other = rows[0], next(r for r in rows if r.topic != rows[0].topic)
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)

    def pairs(name, second):
        posts = [(1, early, 7, one.tag), (1, early, 7, one.tag), (2, early, 7, second), (2, late, 7, other.tag)]
        spark.createDataFrame(posts, "post_id long, received_at timestamp, author_id long, text string").write.parquet(f"{tmp_path}/{name}/feed_posts.parquet")
        for table in ("topic_tags", "lexicon", "valence_modifiers"):
            spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return [(r.accounts, r.prefer_a, r.prefer_b) for r in reports.topic_head_to_head(spark, f"{tmp_path}/{name}").collect()]

    assert pairs("without", "no topic yet") == []
    assert pairs("with", other.tag) == [(1, 0, 0)]


def test_trend_digest(spark, odd, scored):
    posts = {r.post_id: (r, p) for r, _, p in scored[0]}
    users, held = defaultdict(set), defaultdict(list)
    for r, polarity in posts.values():
        for tag in set(brute.hashtags(r.text or "")):
            users[r.created_at.date(), tag].add(r.author_id)
            held[r.created_at.date(), tag].append((r, polarity))
    by_day = defaultdict(list)
    for (day, tag), accounts in users.items():
        earlier = sum(len(users.get((day - dt.timedelta(days=d), tag), ())) for d in range(1, 8))
        by_day[day].append((-7 * len(accounts) / (7 + earlier), -len(accounts), tag))
    expected = {}
    for day, ranked in by_day.items():
        for rank, (rise, accounts, tag) in enumerate(sorted(ranked)[:10], 1):
            own = held[day, tag]
            others = Counter(t for r, _ in own for t in set(brute.hashtags(r.text)) - {tag})
            related = min(others, key=lambda t: (-others[t], t), default=None)
            average = trunc(sum(p for _, p in own) / len(own) * 100) / 100
            first = min((r.created_at, r.post_id) for r, _ in own)[1]
            expected[day, rank] = (tag, -accounts, len(own), -rise, average, related, first)
    assert {(r.day, r["rank"]): tuple(r)[2:] for r in reports.daily_trend_digest(spark, odd).collect()} == expected


def test_deleted_posts_go_and_a_rerun_changes_nothing(spark, odd, tmp_path):
    posts = spark.read.parquet(f"{odd}/feed_posts.parquet")
    expected = {}
    for r in spark.read.parquet(f"{odd}/feed_raw.parquet").collect():
        try:
            notice = json.loads(r.value)
        except ValueError:
            continue
        status = notice.get("delete", {}).get("status", {}) if isinstance(notice, dict) and "text" not in notice else {}
        if isinstance(status.get("id"), int):
            expected[status["id"]] = min(r.received_at, expected.get(status["id"], r.received_at))
    copies = Counter(r.post_id for r in posts.select("post_id").collect())
    receipt = post_jobs.deleted_posts_purge(spark, odd)
    assert {r.post_id: (r.noticed_at, r.removed_rows) for r in receipt.collect()} == {i: (at, copies[i]) for i, at in expected.items()}

    table = LiveTable(spark, str(tmp_path / "posts"), posts.schema, "day")
    table.write(posts.withColumn("day", F.date_format("created_at", "yyyy-MM-dd")))
    notices = posts.select("post_id").limit(3).withColumn("noticed_at", F.current_timestamp())
    notices = spark.createDataFrame(notices.collect(), notices.schema)
    want = sortable(posts.join(notices, "post_id", "left_anti").select(posts.columns).collect())
    for _ in range(2):
        before = table.read()
        post_jobs.purge_deleted_posts(table, notices)
        assert sortable(table.read().select(posts.columns).collect()) == want
        assert before.count() >= len(want)  # a reader that began earlier still has its files
