"""Hashtag occurrence tables and their counts.

Counts are ``groupBy().agg()`` with map-side partial aggregation, so the
promotional tag that fills a tenth of the feed costs one partial row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags


def occurrences(posts: DataFrame, keep: list = ()) -> DataFrame:
    """One row per hashtag occurrence of each stored row: ``keep`` columns, hashtag."""
    return posts.select(*keep, F.explode(extract_hashtags("text")).alias("hashtag"))


def distinct_tags_per_row(posts: DataFrame, keep: list = ()) -> DataFrame:
    """Each stored row's distinct hashtags, sorted."""
    return posts.select(*keep, F.array_sort(F.array_distinct(extract_hashtags("text"))).alias("tags"))


def mention_counts(occ: DataFrame, keys: list = ()) -> DataFrame:
    return occ.groupBy(*keys, "hashtag").agg(F.count(F.lit(1)).alias("mentions"))
