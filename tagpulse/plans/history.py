"""Per-interval history of the line topic-sentiment job, rebuilt from stored rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import history as hist
from tagpulse.operators.units import strict_units
from tagpulse.plans import inputs
from tagpulse.session import new_work_dir
from tagpulse.streaming.sinks import push_snapshots


def relay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative per-topic result of the relay lines after every 2-second arrival interval."""
    d = inputs.dictionary(spark, data_dir)
    lex = inputs.lexicon(spark, data_dir)
    lines = inputs.relay_lines(spark, data_dir, ["received_at", "line"])
    units = strict_units(lines, d, lex, keep=["received_at"], matched_only=False)
    return hist.cumulative_all_topics(units, d.topics)


def write_relay_history(spark: SparkSession, data_dir: str, target: str, daily: bool = False) -> hist.HistoryTable:
    table = hist.HistoryTable(spark, target, daily)
    table.write(relay_history(spark, data_dir))
    return table


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-interval history in a folder per interval and read it back."""
    table = write_relay_history(spark, data_dir, new_work_dir(spark, "result_history"))
    return table.read()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored interval's rows: the readers' current view."""
    table = write_relay_history(spark, data_dir, new_work_dir(spark, "latest_snapshot"), daily=True)
    return table.latest()


def offline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history as one chart-ready row per interval, one column per topic."""
    table = write_relay_history(spark, data_dir, new_work_dir(spark, "offline_report"), daily=True)
    return hist.pivot_report(table.read(), inputs.dictionary(spark, data_dir).topics)


def dashboard_snapshot_feed(
    spark: SparkSession, data_dir: str, transport: Callable[[list, list], None] | None = None, on_error: str = "raise"
) -> DataFrame:
    """The aligned labels-and-values snapshot the dashboard receives after each interval.

    With a ``transport`` every snapshot is also pushed, in interval order.
    """
    d = inputs.dictionary(spark, data_dir)
    lines = inputs.relay_lines(spark, data_dir, ["received_at", "line"])
    units = strict_units(lines, d, inputs.lexicon(spark, data_dir), keep=["received_at"], matched_only=False)
    snapshots = hist.snapshots_of_units(units, d.topics)
    if transport is not None:
        push_snapshots(snapshots, transport, on_error)
    return snapshots
