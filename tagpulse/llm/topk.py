"""Exact top-k inner-product search with a bit-sliced index.

Vectors are quantised to integers. A block of them is indexed as bitmaps: for
every component and every binary digit one bitmap with a bit per row. A
query's scores for the whole block are then added up as binary numbers spread
over bitmaps, and the best rows are read off from the highest digit down.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
LIMIT = 2.0**52  # larger components do not fit a long once they are scaled
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 1_024


class BitSlices:
    """Index of one block: ``planes[i, b]`` is the bitmap of digit b of component i."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.rows = len(vectors)
        self.words = -(-self.rows // 64)
        self.low = vectors.min(0)  # digits are taken from the distance to the component's minimum
        raised = vectors - self.low
        self.high = raised.max(0)
        self.digits = max(1, int(self.high.max()).bit_length())
        bits = np.zeros((vectors.shape[1], self.digits, self.words * 64), np.uint8)
        for b in range(self.digits):
            bits[:, b, : self.rows] = ((raised >> b) & 1).T
        self.planes = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.every = np.packbits(np.arange(self.words * 64) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the binary digits, lowest first, of every row's inner product with the
        query, raised by the same constant for all rows.

        A component with a negative weight adds its complement times the weight's size.
        """
        size = np.abs(query)
        by_place: list[list[np.ndarray]] = []
        flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))
        for k in range(int(size.max()).bit_length() if len(size) else 0):
            chosen = np.flatnonzero((size >> k) & 1)
            for b in range(self.digits):
                while len(by_place) <= k + b:
                    by_place.append([])
                by_place[k + b].append(self.planes[chosen, b] ^ flip[chosen, None])
        digits, carried = [], np.empty((0, self.words), np.uint64)
        place = 0
        while place < len(by_place) or len(carried):
            addends = np.concatenate([carried, *(by_place[place] if place < len(by_place) else [])])
            carries = []
            while len(addends) > 1:  # full adders: three bitmaps become a sum here and a carry one place up
                n = len(addends) // 3
                if n == 0:
                    a, b = addends
                    carries.append((a & b)[None])
                    addends = (a ^ b)[None]
                    break
                a, b, c = addends[:n], addends[n : 2 * n], addends[2 * n : 3 * n]
                ab = a ^ b
                carries.append((a & b) | (ab & c))
                addends = np.concatenate([ab ^ c, addends[3 * n :]])
            digits.append(addends[0] if len(addends) else np.zeros(self.words, np.uint64))
            carried = np.concatenate(carries) if carries else carried[:0]
            place += 1
        return digits

    def top(self, query: np.ndarray, k: int, without: int | None) -> np.ndarray:
        """Positions of the k rows with the highest scores; boundary ties go to the first rows."""
        sure, open_ = np.zeros(self.words, np.uint64), self.every.copy()
        if without is not None:
            open_[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        have = 0
        for digit in reversed(self.scores(query)):
            ones = open_ & digit
            n = int(np.bitwise_count(ones).sum())
            if have + n > k:
                open_ = ones
            else:
                sure, have = sure | ones, have + n
                open_ = open_ & ~digit
            if have == k:
                break
        return np.concatenate([_positions(sure), _positions(open_)[: k - have]])


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as longs; one that does not fit is an error."""
    if max(np.abs(rows).max(initial=0), np.abs(query).max(initial=0)) < 1 << 28:
        return rows @ query
    return np.array([int(x) for x in rows.astype(object) @ query.astype(object)], np.int64)


def quantised(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows as (id, vector of long): floor(256 x) of every component x.

    Left out are vectors that are null or empty, or that hold a null, infinite
    or NaN component. A finite component of size 2 ** 52 or more is an error.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def scaled(x: Column) -> Column:
        large = F.raise_error(F.lit("a vector component is too large to be searched")).cast("long")
        return F.when(F.abs(x.cast("double")) < LIMIT, F.floor(x.cast("double") * SCALE)).otherwise(large)

    return vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(key).alias("id"), F.transform(vector, scaled).alias("vector")
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows with the highest inner product for every query, ties to the smaller id.

    Both tables come from ``quantised``. Returns query_id, ``rank`` from 1,
    vec_id and score. A query's own row (same id) is no candidate, and only
    vectors of the query's length are. Blocks of queries meet blocks of rows,
    each pair in a task of bounded size; of its block a query keeps k rows.
    """
    row_blocks = vectors.count() // BLOCK_ROWS + 1
    query_blocks = queries.count() // BLOCK_QUERIES + 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.select("id", "vector", F.size("vector").alias("dim"), dealt(row_blocks).alias("rows"), every(query_blocks).alias("queries"))
    asked = queries.select("id", "vector", F.size("vector").alias("dim"), dealt(query_blocks).alias("queries"), every(row_blocks).alias("rows"))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            block = block.sort_values("id", ignore_index=True)
            ids, matrix = block["id"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(np.int64)
            index = BitSlices(matrix)
            for query_id, query in zip(wanted["id"], wanted["vector"], strict=True):
                query = np.asarray(query, np.int64)
                at = int(np.searchsorted(ids, query_id))
                own = at if at < len(ids) and ids[at] == query_id else None
                best = index.top(query, k, own)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": exact_scores(matrix[best], query)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["dim", "rows", "queries"]
    best = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
