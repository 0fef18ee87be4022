"""Per-topic sentiment aggregates and running totals.

Aggregations are declared with ``groupBy().agg()`` so Spark combines partial
sums in each map task before the shuffle: a hot topic or tag costs one
partial row per task, not one row per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import truncated_average


def with_average(df: DataFrame, total: str = "sentiment_sum", count: str = "post_count", name: str = "average_sentiment") -> DataFrame:
    return df.withColumn(name, truncated_average(total, count))


def topic_sentiment(units: DataFrame, keys: tuple = (), topic: str = "topic", polarity: str = "polarity") -> DataFrame:
    """Sum of polarities, unit count and truncated mean per topic (and keys).

    Units without a topic are grouped too and removed after the aggregate,
    so the expensive topic expression is evaluated once per unit.
    """
    grouped = (
        units.groupBy(*keys, topic)
        .agg(F.sum(polarity).cast("long").alias("sentiment_sum"), F.count(F.lit(1)).alias("post_count"))
        .where(F.col(topic).isNotNull())
    )
    return with_average(grouped).select(*keys, topic, "sentiment_sum", "post_count", "average_sentiment")


def polarity_breakdown(units: DataFrame, topic: str = "topic", polarity: str = "polarity") -> DataFrame:
    """Positive, negative and neutral unit counts per topic."""
    p = F.col(polarity)
    return (
        units.groupBy(topic)
        .agg(
            F.count_if(p == 1).alias("positive"),
            F.count_if(p == -1).alias("negative"),
            F.count_if(p == 0).alias("neutral"),
        )
        .where(F.col(topic).isNotNull())
    )


def running_sums(
    df: DataFrame,
    partition: list,
    order: str,
    chunk: Column,
    sums: list,
) -> DataFrame:
    """Cumulative sums of ``sums`` over ``order`` within ``partition``.

    A single window over the whole order would put each partition key in
    one task. Instead the order axis is cut into chunks (``chunk`` is a
    coarse bucket of ``order``, such as its day): running sums are taken
    within each (partition, chunk) window, and the totals of earlier chunks,
    one small row per chunk, are added back. Work spreads over keys times
    chunks. Input rows must be unique per (partition, order), and ``chunk``
    must be integral.
    """
    # A non-nullable chunk key keeps Catalyst from inferring different null
    # filters on the two uses of the input, so the input's shuffle is reused.
    cdf = df.withColumn("_chunk", F.coalesce(chunk.cast("long"), F.lit(0).cast("long")))
    within = Window.partitionBy(*partition, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = cdf.select(*cdf.columns, *[F.sum(s).over(within).alias(f"_run_{s}") for s in sums])
    chunk_totals = cdf.groupBy(*partition, "_chunk").agg(*[F.sum(s).alias(f"_tot_{s}") for s in sums])
    # One row per key and chunk (e.g. per day): small enough for one window.
    earlier = (Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_totals.select(
        *partition, "_chunk", *[F.coalesce(F.sum(f"_tot_{s}").over(earlier), F.lit(0)).alias(f"_off_{s}") for s in sums]
    )
    joined = running.join(offsets, [*partition, "_chunk"], "inner")
    out = joined
    for s in sums:
        out = out.withColumn(f"cum_{s}", (F.col(f"_run_{s}") + F.col(f"_off_{s}")).cast("long"))
    return out.drop("_chunk", *[f"_run_{s}" for s in sums], *[f"_off_{s}" for s in sums])


def result_view(result: DataFrame, name: str = "topic_results") -> DataFrame:
    """Register a result as a temporary view and select its reported columns in SQL.

    Lets dashboards and ad-hoc readers query the current result by name.
    """
    result.createOrReplaceTempView(name)
    return result.sparkSession.sql(f"SELECT topic, average_sentiment FROM {name}")
