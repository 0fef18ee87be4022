"""Cumulative per-topic results after each arrival interval, rebuilt in batch.

A live job publishes the totals since start after every 2-second interval.
From stored rows the same history is rebuilt without replaying the stream:

1. one aggregate gives one row per interval holding a row, with each
   dictionary topic's polarity sum and unit count as columns (partial
   aggregation before the shuffle);
2. running sums of those columns are taken per day of intervals, with the
   totals of earlier days added back (``running_sums``), so the history is
   spread over one window per day instead of one global window;
3. an unpivot turns each interval row into one row per topic seen so far;
   quiet topics carry their earlier totals forward by construction.

The rebuilt history is stored with one folder per interval; writing an
interval again replaces its folder, and readers see either all old or all new
rows (``sources.live_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagpulse.sources.live_table import LiveTable
from tagpulse.functions.text import truncated_average
from tagpulse.functions.timeutil import MICROS_PER_SECOND, bucket_index, floor_time
from tagpulse.operators import aggregates

INTERVAL_MICROS = 2 * MICROS_PER_SECOND
RESULT_COLUMNS = ["batch_start", "topic", "sentiment_sum", "post_count", "average_sentiment"]
_RESULT_TYPES = "batch_start timestamp, topic string, sentiment_sum long, post_count long, average_sentiment double"


def interval_start(arrival, width_micros: int = INTERVAL_MICROS):
    """Start of the arrival interval: received_at truncated to an even second (UTC)."""
    return floor_time(arrival, width_micros)


def _day_chunk(col: str = "batch_start"):
    return bucket_index(col, 24 * 3600 * MICROS_PER_SECOND)


def interval_columns(units: DataFrame, topics: list, arrival: str = "received_at", width_micros: int = INTERVAL_MICROS) -> DataFrame:
    """One row per interval holding a unit (matched or not): per-topic polarity
    sums ``s<i>`` and unit counts ``n<i>`` in dictionary order."""
    aggs = []
    for i, t in enumerate(topics):
        hit = F.col("topic") == F.lit(t)
        aggs += [
            F.sum(F.when(hit, F.col("polarity")).otherwise(F.lit(0))).cast("long").alias(f"s{i}"),
            F.count_if(hit).alias(f"n{i}"),
        ]
    return units.groupBy(interval_start(arrival, width_micros).alias("batch_start")).agg(*aggs)


def _cumulate(per_interval: DataFrame, topics: list) -> DataFrame:
    """Running per-topic sums over intervals, spread over (day) windows."""
    sums = [f"{k}{i}" for i in range(len(topics)) for k in ("s", "n")]
    return aggregates.running_sums(per_interval, [], "batch_start", _day_chunk(), sums)


def _unpivot(cum: DataFrame, topics: list, keep_when) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("topic"),
                F.col(f"cum_s{i}").alias("sentiment_sum"),
                F.col(f"cum_n{i}").alias("post_count"),
                keep_when(i).alias("_keep"),
            )
            for i, t in enumerate(topics)
        ]
    )
    out = cum.select("batch_start", F.explode(F.filter(rows, lambda r: r["_keep"])).alias("r")).select(
        "batch_start", "r.topic", "r.sentiment_sum", "r.post_count"
    )
    return aggregates.with_average(out)


def cumulative_all_topics(units: DataFrame, topics: list, arrival: str = "received_at", width_micros: int = INTERVAL_MICROS) -> DataFrame:
    """Totals since start after each interval holding a unit, for every topic seen so far.

    ``units`` are all units (``topic`` null when unmatched) with ``polarity``
    and the arrival column; every interval holding one appears. Topics seen
    so far are carried forward through quiet intervals. The work is one
    aggregate to one row per interval (topics as columns), running sums per
    day with earlier days added back, and an unpivot.
    """
    per_interval = interval_columns(units, topics, arrival, width_micros)
    cum = _cumulate(per_interval, topics)
    return _unpivot(cum, topics, lambda i: F.col(f"cum_n{i}") > 0)


def changes_of_totals(stored: DataFrame, topics: list) -> DataFrame:
    """Totals since start, only for the topics with a unit in each interval (a change feed).

    ``stored`` holds rows of ``interval_columns``; an interval whose units came
    in several batches has several rows, which are added up.
    """
    sums = [f"{k}{i}" for i in range(len(topics)) for k in ("s", "n")]
    per_interval = stored.groupBy("batch_start").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
    return _unpivot(_cumulate(per_interval, topics), topics, lambda i: F.col(f"n{i}") > 0)


def snapshots_of_units(units: DataFrame, topics: list, arrival: str = "received_at", width_micros: int = INTERVAL_MICROS) -> DataFrame:
    """Aligned labels-and-values snapshots straight from the per-interval
    totals: each interval's row already holds every topic, so the arrays are
    built in place (topics in code-point order) with no regrouping shuffle."""
    per_interval = interval_columns(units, topics, arrival, width_micros)
    cum = _cumulate(per_interval, topics)
    index = {t: i for i, t in enumerate(topics)}
    entries = F.array(
        *[
            F.struct(
                F.lit(t).alias("topic"),
                F.when(
                    F.col(f"cum_n{index[t]}") > 0,
                    truncated_average(F.col(f"cum_s{index[t]}"), F.col(f"cum_n{index[t]}")),
                ).alias("average"),
                (F.col(f"cum_n{index[t]}") > 0).alias("seen"),
            )
            for t in sorted(topics)
        ]
    )
    seen = F.filter(entries, lambda e: e["seen"])
    return cum.select(
        "batch_start",
        F.transform(seen, lambda e: e["topic"]).alias("labels"),
        F.transform(seen, lambda e: e["average"]).alias("values"),
    ).where(F.size("labels") > 0)


def mention_columns(posts: DataFrame, tags: list, arrival: str = "received_at") -> DataFrame:
    """One row per interval holding a post: mentions ``n<i>`` of each tag in the posts' ``tags``."""
    counts = [F.sum(F.size("tags") - F.size(F.array_remove("tags", t))).cast("long").alias(f"n{i}") for i, t in enumerate(tags)]
    return posts.groupBy(interval_start(arrival).alias("batch_start")).agg(F.count(F.lit(1)).alias("posts"), *counts)


def mention_snapshots(per_interval: DataFrame, tags: list, before: list | None = None) -> DataFrame:
    """Aligned labels and values after each interval: the tags mentioned so far, in order, with their mentions.

    ``before`` holds mentions of each tag from before the first interval.
    """
    cum = aggregates.running_sums(per_interval, [], "batch_start", _day_chunk(), [f"n{i}" for i in range(len(tags))])
    totals = {t: F.col(f"cum_n{i}") + F.lit(before[i] if before else 0) for i, t in enumerate(tags)}
    entries = F.array(*[F.struct(F.lit(t).alias("tag"), totals[t].cast("long").alias("n")) for t in sorted(tags)])
    seen = F.filter(entries, lambda e: e["n"] > 0)
    return cum.select(
        "batch_start", F.transform(seen, lambda e: e["tag"]).alias("labels"), F.transform(seen, lambda e: e["n"]).alias("values")
    ).where(F.size("labels") > 0)


class HistoryTable:
    """Stored per-interval results, by default in one folder per interval.

    With ``daily`` a folder holds all intervals of a UTC day: much faster to
    write for a history that is always rebuilt as a whole, but replaying an
    interval then takes writing its whole day.
    """

    def __init__(self, spark: SparkSession, path: str, daily: bool = False):
        self.table = LiveTable(spark, path, StructType.fromDDL(_RESULT_TYPES), "interval", small=not daily)
        self.names = "yyyyMMdd" if daily else "yyyyMMdd'T'HHmmss"

    def write(self, history: DataFrame) -> None:
        """Write intervals; their folders' earlier rows are replaced, all other folders stay."""
        keyed = history.select(*RESULT_COLUMNS, F.date_format("batch_start", self.names).alias("interval"))
        # Many small folders: all cores take part in writing them.
        self.table.write(keyed.repartition(keyed.sparkSession.sparkContext.defaultParallelism, "interval"))

    def read(self) -> DataFrame:
        return self.table.read().select(*RESULT_COLUMNS)

    def latest(self) -> DataFrame:
        """Rows of the newest stored interval; only its folder is read."""
        newest = self.table.folders().agg(F.max("interval")).first()[0]
        rows = self.table.read(F.col("interval") == F.lit(newest)).select(*RESULT_COLUMNS)
        return rows.join(rows.agg(F.max("batch_start").alias("batch_start")), "batch_start").select(*RESULT_COLUMNS)


def pivot_report(history: DataFrame, topics: list) -> DataFrame:
    """One row per interval with one average column per topic, in the given order."""
    wide = history.groupBy("batch_start").pivot("topic", topics).agg(F.first("average_sentiment"))
    return wide.select("batch_start", *[F.col(t).cast("double").alias(t) for t in topics])
