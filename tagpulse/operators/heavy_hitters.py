"""Frequent items with bounded memory, by Spark's mergeable top-k sketch."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items each sketch tracks. An estimate is off by at most about three times
# the number of occurrences divided by this: 0.03 %.
TRACKED = 10_000


def heavy_hitters(occurrences: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtags with at least ``share`` of all occurrences, with estimated mentions.

    No frequent hashtag is missed; one that falls short of the share by less
    than the sketch's error may be reported too.
    """
    most = ceil(2 / share)  # twice as many as can hold the share
    found = occurrences.where(F.col("hashtag").isNotNull()).agg(
        F.expr(f"approx_top_k(hashtag, {most}, {TRACKED})").alias("top"), F.count("*").alias("total")
    )
    estimates = found.select("total", F.inline("top").alias("hashtag", "mentions_estimate"))
    return estimates.where(F.col("mentions_estimate") >= share * F.col("total")).select("hashtag", "mentions_estimate")
