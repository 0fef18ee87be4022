"""Rows a stream with a lateness allowance would drop.

For each row the watermark is the greatest created_at among rows that
arrived strictly earlier, minus the allowance. This is an exclusive running
maximum over arrival time, computed in three distributed steps instead of
one global window:

1. one row per distinct received_at with its greatest created_at (an
   aggregate with map-side combining, so a burst of rows sharing one
   arrival time is reduced before the shuffle);
2. running maxima within hourly chunks of arrival time, plus the maxima of
   all earlier chunks (one small row per chunk);
3. an equi-join of the rows with their arrival time's watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.timeutil import MICROS_PER_HOUR, bucket_index


def arrival_watermarks(rows: DataFrame, received: str = "received_at", created: str = "created_at") -> DataFrame:
    """received_at -> greatest created_at of strictly earlier arrivals (null for the first)."""
    per_arrival = rows.groupBy(received).agg(F.max(created).alias("_max_created")).withColumn(
        "_chunk", bucket_index(received, MICROS_PER_HOUR)
    )
    within = Window.partitionBy("_chunk").orderBy(received).rowsBetween(Window.unboundedPreceding, -1)
    running = per_arrival.withColumn("_prev_in_chunk", F.max("_max_created").over(within))
    chunk_max = per_arrival.groupBy("_chunk").agg(F.max("_max_created").alias("_chunk_max"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_prev_chunks"))
    return running.join(chunk_prefix, "_chunk").select(
        received, F.greatest("_prev_in_chunk", "_prev_chunks").alias("max_earlier_created")
    )


def late_rows(rows: DataFrame, allowance_micros: int, received: str = "received_at", created: str = "created_at") -> DataFrame:
    marks = arrival_watermarks(rows, received, created)
    joined = rows.join(marks, received)
    watermark_us = F.unix_micros("max_earlier_created") - F.lit(allowance_micros)
    lateness = watermark_us - F.unix_micros(created)
    return joined.where(lateness > 0).select("post_id", received, created, lateness.alias("lateness_us"))
