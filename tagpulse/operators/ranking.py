"""Top-k ranking, overall and per group.

Overall top-k uses ``orderBy().limit()``, which Spark runs as a per-task
top-k followed by one small merge. Per-group top-k filters ``row_number()``
over a window; Spark inserts a partial group limit before the shuffle, so
each task sends at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, score: str = "mentions", name: str = "hashtag") -> DataFrame:
    """The first k rows by score descending, ties by name ascending, with rank 1..k."""
    top = df.orderBy(F.desc(score), F.asc(name)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc(score), F.asc(name))).alias("rank"), name, score)


def top_k_per(df: DataFrame, keys: list, k: int, score: str = "mentions", name: str = "hashtag") -> DataFrame:
    """The first k rows of each group by score descending, ties by name ascending."""
    w = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(name))
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*keys, "rank", name, score)
