"""Hours in which a topic's sentiment departs from that of the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.timeutil import MICROS_PER_HOUR, bucket_index, floor_time

LIMIT = 3.0  # standard deviations from which an hour raises an alarm
HOURS = 24


def hourly_moments(units: DataFrame) -> DataFrame:
    """Number, sum and sum of squares of the polarities per UTC hour of posting and topic; these can be added up."""
    hour = floor_time("created_at", MICROS_PER_HOUR).alias("window_start")
    square = F.col("polarity") * F.col("polarity")
    return units.groupBy(hour, "topic").agg(F.count(F.lit(1)).alias("n"), F.sum("polarity").alias("total"), F.sum(square).alias("squares"))


def shifts(moments: DataFrame) -> DataFrame:
    """Each hour's mean polarity against the 24 hours before, in standard deviations (``shift``), and ``alarm``.

    With m and n of the hour, and m0, n0 and the variance v0 of the day before:
    (m - m0) / sqrt(v0 * (1 / n + 1 / n0)); null without posts or variance
    before. Whole numbers decide whether the means are equal or v0 is 0.
    """
    day = Window.partitionBy("topic").orderBy("_hour").rangeBetween(-HOURS, -1)
    sums = moments.withColumn("_hour", bucket_index("window_start", MICROS_PER_HOUR)).select(
        "window_start", "topic", "n", "total", *[F.coalesce(F.sum(c).over(day), F.lit(0)).alias(f"{c}0") for c in ("n", "total", "squares")]
    )
    n, total, n0, total0 = (F.col(c).cast("double") for c in ("n", "total", "n0", "total0"))
    spread = F.col("squares0") * F.col("n0") - F.col("total0") * F.col("total0")  # v0 * n0 * n0
    error = F.sqrt(spread.cast("double") / (n0 * n0) * (1 / n + 1 / n0))
    equal = F.col("total") * F.col("n0") == F.col("total0") * F.col("n")
    shift = F.when(spread > 0, F.when(equal, F.lit(0.0)).otherwise((total / n - total0 / n0) / error))
    out = sums.select("window_start", "topic", F.col("n").alias("post_count"), shift.alias("shift"))
    return out.withColumn("alarm", F.coalesce(F.abs("shift") >= LIMIT, F.lit(False)))
