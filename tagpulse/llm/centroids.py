"""Clustering around centroids by a progressive search in Walsh-Hadamard space.

Vectors and centroids are integers, and so are their Walsh-Hadamard
coefficients, which keep distances up to the factor 64. Squared differences are
added up from coarse coefficients to fine ones. A centroid whose sum so far
exceeds a full distance already known is strictly worse and drops out; the
others are followed through all 64 coefficients, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 64
SCALE = 64
LEVELS = (0, 1, 2, 4, 8, 16, 32, 64)
_SMALL = 1 << 20  # components below this keep all sums within 64 bits
_ROWS = 4_096  # vectors searched together


def walsh_matrix(size: int = SIZE) -> np.ndarray:
    """Walsh functions as rows, those with the fewest changes of sign first."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(1), kind="stable")]


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """floor(64 x) of every component: 64-bit integers, or Python's own if some are large."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if not len(scaled) or np.abs(scaled).max() < _SMALL:
        return scaled.astype(np.int64)
    return np.array([[int(x) for x in row] for row in scaled.tolist()], object)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and squared distance."""
    walsh = walsh_matrix()
    ours, theirs = vectors @ walsh.T, centroids @ walsh.T
    sums = np.zeros((len(ours), len(theirs)), np.result_type(ours, theirs))
    open_ = np.ones(sums.shape, bool)
    known = None
    for low, high in zip(LEVELS, LEVELS[1:], strict=False):
        row, at = np.nonzero(open_)
        step = ours[row, low:high] - theirs[at, low:high]
        sums[row, at] += (step * step).sum(1)
        worst = sums.max() + 1
        leading = np.where(open_, sums, worst).argmin(1)
        whole = ours - theirs[leading]
        whole = (whole * whole).sum(1)
        known = whole if known is None else np.minimum(known, whole)
        open_ &= sums <= known[:, None]
    best = np.where(open_, sums, sums.max() + 1).argmin(1)
    return best, sums[np.arange(len(best)), best] // SIZE


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            vectors = whole_numbers(part.column("vector").flatten().to_numpy().reshape(-1, SIZE))
            yield part, vectors, *nearest(vectors, centroids)


def usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows as (id, vector of double): those with exactly 64 components, none null, infinite or NaN."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return table.where((F.size(vector) == SIZE) & finite).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order. Rows without an id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).collect()
    return whole_numbers(np.array([r["vector"] for r in rows], np.float64).reshape(-1, SIZE))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' exact mean; one without vectors stays.

    Every task sends one sum per centroid and component, whatever its number of rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), SIZE), object), np.zeros(len(centroids), np.int64)
        for _, rows, cluster, _ in _searched(batches, centroids):
            for c in np.unique(cluster):
                sums[c] += rows[cluster == c].sum(0).astype(object)
            counts += np.bincount(cluster, minlength=len(centroids))
        number, at = np.divmod(np.arange(sums.size), SIZE)
        totals = pa.array([Decimal(int(x)) for x in sums.reshape(-1)], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(at), totals, pa.array(counts[number])], ["cluster", "at", "total", "n"])

    parts = vectors.mapInArrow(add, "cluster long, at long, total decimal(38,0), n long")
    out = centroids.astype(object)
    for r in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r["n"]:
            out[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return out if len(out) and np.abs(out).max() >= _SMALL else out.astype(np.int64)


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the rows of ``usable``: (id, cluster, distance), and the final centroids.

    Starts from ``first_centroids``; each round assigns all vectors and moves
    the centroids, then the vectors are assigned once more. ``vectors`` is read
    once per round, so it should be a stored table; only the centroids reach
    the driver. With fewer vectors than ``count`` there are as many centroids
    as vectors, without any the result is empty. A squared distance that does
    not fit a long is an error.
    """
    centroids = first_centroids(vectors, count, seed)
    id_type = vectors.schema["id"].dataType.simpleString()
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in _searched(batches, centroids):
            columns = [part.column("id"), pa.array(number, pa.int32()), pa.array(distance.tolist(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), centroids
