"""A posts table holding each post once, kept by idempotent upserts.

A post's row has its content, and the distinct times at which it was delivered;
these make merging the same rows again, in another order or split into batches,
give the same table. Rows lie in one folder per day of posting, which all
copies of a post share, so a merge reads and replaces only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagpulse.functions.timeutil import utc_day
from tagpulse.sources.live_table import LiveTable

CONTENT = ["created_at", "author_id", "lang", "text", "lon", "lat"]
_TYPES = "post_id long, created_at timestamp, author_id long, lang string, text string, lon double, lat double, arrivals array<timestamp>"


def posting_day() -> Column:
    """The folder of a post: its UTC day of posting."""
    return F.coalesce(utc_day("created_at").cast("string"), F.lit("none")).alias("day")


class PostStore:
    def __init__(self, spark: SparkSession, path: str):
        self.table = LiveTable(spark, path, StructType.fromDDL(_TYPES), "day")

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of stored rows (any order, copies allowed)."""
        rows = batch.groupBy("post_id", "received_at").agg(*[F.first(c, ignorenulls=True).alias(c) for c in CONTENT])
        new = rows.select("post_id", *CONTENT, F.array("received_at").alias("arrivals"), posting_day())
        known = self.table.read().join(new.select("day").distinct(), "day", "left_semi")
        first = F.array_min("arrivals")
        merged = new.unionByName(known).groupBy("post_id").agg(
            *[earliest_non_null(c, first).alias(c) for c in CONTENT],
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("arrivals")))).alias("arrivals"),
        )
        self.table.write(merged.select("*", posting_day()).hint("rebalance", "day"))

    def posts(self) -> DataFrame:
        """Every post once, with its first arrival and its number of distinct deliveries."""
        arrivals = F.col("arrivals")
        return self.table.read().select(
            "post_id", *CONTENT, F.get(arrivals, 0).alias("first_received_at"), F.size(arrivals).cast("long").alias("deliveries")
        )


def earliest_non_null(column: str, order="received_at"):
    """The column's value from the earliest delivery where it is not null.

    Copies of a post carry the same content; a copy that lost a field does
    not blank it out.
    """
    order = F.col(order) if isinstance(order, str) else order
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), order))
