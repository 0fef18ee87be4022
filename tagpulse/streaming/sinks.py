"""Sinks for streaming jobs, all driven by ``foreachBatch``.

``foreachBatch`` may run a batch again after a failure, so every sink keys
its writes by ``batch_id`` and overwrites that batch's folder: a replayed
batch replaces its rows instead of adding them.
"""

from __future__ import annotations

import contextlib
import logging
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagpulse.functions.timeutil import utc_day
from tagpulse.operators.posts_table import earliest_non_null
from tagpulse.sources.tables import path_exists

log = logging.getLogger(__name__)


class ResultTableSink:
    """Stores one result per batch, in the folder ``batch_id=<n>``.

    ``transform`` computes what to store from the batch's rows. With ``carry``
    the stored result is ``carry(result of the batch before, new rows)``: totals
    since start, however long ago that was, for the price of one small table.
    Every folder holds its schema, so results without a row can be read too.
    """

    def __init__(
        self,
        path: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        carry: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ):
        self.path = path.rstrip("/")
        self.transform = transform
        self.carry = carry

    def __call__(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's result and return it, read back."""
        out = self.transform(df) if self.transform else df
        if self.carry and batch_id > 0:
            out = self.carry(self._batch(df.sparkSession, batch_id - 1), out)
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        return self._batch(df.sparkSession, batch_id)

    def _batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def batches(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def latest(self, spark: SparkSession) -> DataFrame:
        stored = self.batches(spark)
        newest = stored.agg(F.max("batch_id").alias("batch_id"))
        return stored.join(newest, "batch_id").drop("batch_id")


class TotalsLogSink(ResultTableSink):
    """Stores each batch's own totals per key; totals since start are added up on read.

    For results with many keys of which a batch changes a few, such as hours:
    no batch rewrites old rows, and a late row corrects its key.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame], keys: list):
        super().__init__(path, transform)
        self.keys = keys

    def current(self, spark: SparkSession) -> DataFrame:
        return summed(self.batches(spark).drop("batch_id"), self.keys)


def summed(totals: DataFrame, keys: list) -> DataFrame:
    """One row per key with the sums of all other columns."""
    values = [c for c in totals.columns if c not in keys]
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


class FirstArrivalSink:
    """Appends each post once, at its first arrival, whatever batch its
    copies come in.

    Rows are stored by the day of ``created_at``, which all copies of a post
    share, then by batch. A batch keeps one row per post_id (earliest
    received_at) and drops the ids that earlier batches stored; only the days
    that it holds are read for that. A replayed batch is compared with earlier
    batches only and overwrites its own folders, so nothing is emitted twice.
    """

    def __init__(self, path: str, columns: list):
        self.path = path.rstrip("/")
        self.columns = columns
        self.schema: StructType | None = None

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        content = [c for c in self.columns if c not in ("post_id", "received_at")]
        first = (
            df.groupBy("post_id")
            .agg(*[earliest_non_null(c).alias(c) for c in content], F.min("received_at").alias("received_at"))
            .select(*self.columns, F.coalesce(utc_day("created_at").cast("string"), F.lit("none")).alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
        )
        self.schema = first.schema
        if path_exists(spark, self.path):
            days = df.select(F.coalesce(utc_day("created_at").cast("string"), F.lit("none")).alias("day")).distinct()
            touched = [r.day for r in days.collect()]  # one short string per day
            earlier = self._stored(spark).where(F.col("day").isin(touched) & (F.col("batch_id") < batch_id))
            first = first.join(earlier.select("post_id"), "post_id", "left_anti")
        first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return (spark.read if self.schema is None else spark.read.schema(self.schema)).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).drop("day", "batch_id")


def snapshot_row(result: DataFrame) -> DataFrame:
    """The batch result as one aligned row: topics in code-point order and averages."""
    return result.agg(F.array_sort(F.collect_list(F.struct("topic", "average_sentiment"))).alias("_r")).select(
        F.transform("_r", lambda r: r["topic"]).alias("labels"),
        F.transform("_r", lambda r: r["average_sentiment"]).alias("values"),
    )


def form_payload(labels: list, values: list) -> dict:
    """Form fields of a dashboard update: ``label`` and ``data`` as list literals."""
    return {"label": str(list(labels)), "data": str(list(values))}


def http_transport(url: str, timeout: float = 5.0) -> Callable[[list, list], None]:
    """POST a snapshot to a dashboard endpoint as form fields; the reply is ignored."""

    def send(labels: list, values: list) -> None:
        body = urllib.parse.urlencode(form_payload(labels, values)).encode()
        request = urllib.request.Request(url, data=body, method="POST")
        # An error status is a reply too; connection errors go to the caller.
        with contextlib.suppress(urllib.error.HTTPError), urllib.request.urlopen(request, timeout=timeout):
            pass

    return send


class TopicResultPublisher:
    """Per-batch handler of the running topic-sentiment job.

    Skips empty results; prints each non-empty result; sends it as one
    aligned labels-and-values snapshot through ``transport``. With a ``store``
    (such as a ``ResultTableSink``) the result is what the store makes of the batch. A failing publish stops
    the query unless ``on_error="log"`` is chosen, in which case it is
    logged and the job carries on.
    """

    def __init__(
        self,
        transport: Callable[[list, list], None] | None = None,
        store: Callable[[DataFrame, int], DataFrame] | None = None,
        printer: Callable[[str], None] | None = print,
        on_error: str = "raise",
    ):
        if on_error not in ("raise", "log"):
            raise ValueError("on_error must be 'raise' or 'log'")
        self.transport = transport
        self.store = store
        self.printer = printer
        self.on_error = on_error
        self.published = 0
        self.failures = 0

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        result = (df if self.store is None else self.store(df, batch_id)).persist()
        try:
            if result.isEmpty():
                return
            if self.printer is not None:
                rows = result.orderBy("topic").collect()
                self.printer(f"batch {batch_id}: " + "; ".join(f"{r.topic} {r.average_sentiment}" for r in rows))
            if self.transport is not None:
                snap = snapshot_row(result).first()
                try:
                    self.transport(list(snap.labels), list(snap.values))
                    self.published += 1
                except Exception:
                    self.failures += 1
                    if self.on_error == "raise":
                        raise
                    log.exception("publishing batch %s failed; carrying on", batch_id)
        finally:
            result.unpersist()


def push_snapshots(snapshots: DataFrame, transport: Callable[[list, list], None], on_error: str = "raise") -> dict:
    """Replay stored snapshots to a dashboard endpoint in interval order.

    A dashboard keeps the last snapshot it received, so pushes must follow
    ``batch_start`` order; rows are brought to the driver one partition at a
    time (``toLocalIterator``), never all at once. A failed push stops the
    replay unless ``on_error="log"``, which logs it and carries on. Returns
    the numbers of pushed and failed snapshots.
    """
    if on_error not in ("raise", "log"):
        raise ValueError("on_error must be 'raise' or 'log'")
    pushed = failed = 0
    ordered = snapshots.select("batch_start", "labels", "values").orderBy("batch_start")
    for row in ordered.toLocalIterator(prefetchPartitions=True):
        try:
            transport(list(row.labels), list(row.values))
            pushed += 1
        except Exception:
            failed += 1
            if on_error == "raise":
                raise
            log.exception("pushing the snapshot of %s failed; carrying on", row.batch_start)
    return {"pushed": pushed, "failed": failed}
