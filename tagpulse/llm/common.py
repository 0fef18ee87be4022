"""Helpers shared by the corpus operators: stored intermediate tables and
running totals that never put one group into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import new_work_dir

# ASCII white space; words are the runs of other characters between it.
WORD_SPACE = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The text's words, unchanged; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and reread it.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices_for(rows: int) -> int:
    """Slices per group for ``running_total``: about the square root of the row count,
    so that both a slice and the list of a group's slices stay small."""
    return max(1, math.isqrt(max(rows, 1)))


def running_total(df: DataFrame, group: list[str], order: list[str], slices: int | Column, value: Column | None = None, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` (default 1 per row) over the rows of the
    same group that come earlier in a fixed pseudo-random order.

    The order is by a hash of the ``order`` columns, then by the columns. A
    group is cut into ``slices`` by that hash; totals of earlier slices are
    added to the running total within the slice, so no task holds a group.
    If ``slices`` is a column, which must never fall as the ``order`` columns
    rise, it is the slice, and the order is that of the columns alone.
    ``group`` columns must not be null. With the default value the result
    numbers each group's rows 0, 1, 2, ... without gaps.
    """
    value = F.lit(1).cast("long") if value is None else value.cast("long")
    slice_ = slices if isinstance(slices, Column) else F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")
    cut = df.withColumn("_slice", slice_).withColumn("_value", value)
    earlier_slices = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        cut.groupBy(*group, "_slice")
        .agg(F.sum("_value").alias("_total"))
        .withColumn("_base", F.coalesce(F.sum("_total").over(earlier_slices), F.lit(0)))
        .drop("_total")
    )
    earlier_rows = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(bases, [*group, "_slice"])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
        .drop("_slice", "_value", "_base")
    )
