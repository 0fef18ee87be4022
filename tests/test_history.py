"""Arrival-interval history: cumulative results, storage and views."""

import tempfile
import time

import pyarrow as pa
from pyspark.sql import functions as F

from tagpulse.operators import history as hist
from tagpulse.plans import history, streams, topic_sentiment, topics
from tagpulse.sources.live_table import LiveTable, rows_by_key

from .conftest import sortable


def test_last_interval_equals_batch_result(spark, sf001):
    h = history.relay_history(spark, sf001)
    last = h.where(F.col("batch_start") == h.agg(F.max("batch_start")).first()[0])
    assert sortable(last.drop("batch_start").collect()) == sortable(topic_sentiment.relay_line_topic_sentiment(spark, sf001).collect())
    assert sortable(history.latest_snapshot(spark, sf001).drop("batch_start").collect()) == sortable(last.drop("batch_start").collect())


def test_history_is_monotone_and_even_seconds(spark, sf001):
    h = history.relay_history(spark, sf001)
    assert h.where((F.second("batch_start") % 2) != 0).count() == 0
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("topic").orderBy("batch_start")
    drops = h.withColumn("prev", F.lag("post_count").over(w)).where(F.col("post_count") < F.col("prev"))
    assert drops.count() == 0
    intervals = spark.read.parquet(f"{sf001}/relay_lines.parquet").select(hist.interval_start("received_at").alias("b")).distinct()
    assert h.select("batch_start").distinct().count() <= intervals.count()


def test_replayed_write_leaves_table_unchanged(spark, sf001):
    path = tempfile.mkdtemp(prefix="history-")
    table = hist.HistoryTable(spark, path)
    rows = history.relay_history(spark, sf001).where(F.dayofmonth("batch_start").between(14, 15))
    table.write(rows)
    before = sortable(table.read().collect())
    table.write(rows.where(F.dayofmonth("batch_start") == 15))
    assert sortable(table.read().collect()) == before


def test_snapshots_are_aligned(spark, sf001):
    snaps = history.dashboard_snapshot_feed(spark, sf001).collect()
    h = {(r.batch_start, r.topic): r.average_sentiment for r in history.relay_history(spark, sf001).collect()}
    for s in snaps[:200]:
        assert s.labels == sorted(s.labels)
        assert [h[(s.batch_start, t)] for t in s.labels] == list(s.values)


def test_offline_report_columns(spark, sf001):
    report = history.offline_report(spark, sf001)
    assert report.columns == ["batch_start", "cycling", "sailing", "chess", "climbing", "rowing", "esports", "surfing", "skating"]
    assert report.count() == history.relay_history(spark, sf001).select("batch_start").distinct().count()


def test_running_history_last_day_equals_totals(spark, sf001):
    rh = topics.running_history(spark, sf001)
    last = rh.where(F.col("day") == rh.agg(F.max("day")).first()[0]).drop("day")
    assert sortable(last.collect()) == sortable(topic_sentiment.topic_sentiment_normalized(spark, sf001).collect())
    days = [r.day for r in rh.select("day").distinct().orderBy("day").collect()]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_change_feed_last_rows_equal_totals(spark, sf001):
    feed = streams.stream_topic_sentiment_updates(spark, sf001)
    latest = feed.groupBy("topic").agg(F.max_by(F.struct("sentiment_sum", "post_count"), "batch_start").alias("v"))
    got = sorted((r.topic, r.v.sentiment_sum, r.v.post_count) for r in latest.collect())
    want = sorted((r.topic, r.sentiment_sum, r.post_count) for r in topic_sentiment.topic_sentiment_normalized(spark, sf001).collect())
    assert got == want


def test_ten_thousand_intervals_are_stored_in_folders_of_their_own(spark, tmp_path):
    """A folder costs little enough for months of 2-second intervals."""
    start = F.timestamp_seconds(F.lit(1_743_465_600) + 2 * F.col("id"))
    rows = spark.range(10_000).select(start.alias("batch_start"), F.lit("chess").alias("topic"), "id", F.lit(2).cast("long").alias("n"), (F.col("id") / 2).alias("mean"))
    rows = rows.toDF(*hist.RESULT_COLUMNS)
    table = hist.HistoryTable(spark, str(tmp_path))
    began = time.monotonic()
    table.write(rows)
    assert table.read().exceptAll(rows).count() == 0 and table.read().count() == 10_000
    assert time.monotonic() - began < 60
    assert len(list(tmp_path.glob("rows/*/interval=*"))) == 10_000
    one = spark.read.parquet(f"{tmp_path}/rows/write=1/interval=20250401T000004")
    assert one.collect() == rows.where("sentiment_sum = 2").collect()


def test_rows_of_a_key_come_together_across_batches():
    """A task's rows arrive in batches that may end anywhere, or be empty."""
    rows = pa.table({"n": [1, 2, 3, 4, 5, 6], "day": ["a", "a", "a", "b", "c", "c"]})
    for size in (1, 2, 4, 6):
        batches = [*rows.to_batches(max_chunksize=size), *rows.slice(0, 0).combine_chunks().to_batches()]
        assert [(day, found["n"].to_pylist()) for day, found in rows_by_key(batches, "day")] == [("a", [1, 2, 3]), ("b", [4]), ("c", [5, 6])]
    assert list(rows_by_key([], "day")) == []


def test_small_folders_hold_all_rows_of_their_key(spark, tmp_path):
    """Whatever order and batches the rows come in; those without a key are left out, repeated ones stay."""
    rows = spark.range(0, 300, 1, 5).select((F.col("id") % 50).alias("n"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("k"), F.col("id") % 7)).alias("key"))
    table = LiveTable(spark, str(tmp_path), rows.schema, "key", small=True)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        table.write(rows)
        assert sortable(table.read().collect()) == sortable(rows.where("key is not null").collect())
        table.write(rows.where("key = 'k3'").limit(1))
        assert table.read().where("key = 'k3'").count() == 1 and table.folders().count() == 6
        table.write(rows.where("key = 'none'"))
        assert table.folders().count() == 6
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
