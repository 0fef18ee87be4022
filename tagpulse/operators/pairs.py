"""Unordered pairs of the elements of one array, as an array expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unordered_pairs(sorted_distinct: Column, first: str = "a", second: str = "b") -> Column:
    """``[(x_i, x_j) for i < j]`` of a sorted array without repeats.

    The pairs of one unit (a post) are built inside that unit's row; the
    count of pairs is bounded by the unit's own length.
    """
    n = F.size(sorted_distinct)
    return F.flatten(
        F.transform(
            sorted_distinct,
            lambda x, i: F.transform(F.slice(sorted_distinct, i + 2, n), lambda y: F.struct(x.alias(first), y.alias(second))),
        )
    )
