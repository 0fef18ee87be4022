import hashlib
import math

import numpy as np
import pytest

from tagpulse.llm import centroids, queries


def expected(rows, count=16, rounds=3):
    kept = {i: [math.floor(64 * float(x)) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centres = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))[::-1] for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centres)):
            own = [kept[i] for i in kept if found[i][0] == n]
            centres[n] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[n]
    return assign(), centres


@pytest.mark.parametrize("size", [0.3, 1e4])
def test_clusters_equal_brute_force(spark, tmp_path, size):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(0, size, 64) + (i % 5)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(900 + i, rows[7][1]) for i in range(20)]  # repeated vectors: equally near centroids
    rows += [(950, None), (951, []), (952, [0.5] * 63), (953, [0.5] * 63 + [None]), (954, [float("nan")] * 64), (955, [float("inf")] * 64)]
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r["vec_id"]: r for r in queries.clustered_vectors(spark, str(tmp_path)).collect()}
    want, centres = expected(rows)
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == want
    for i, r in found.items():
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[want[i][0]])).encode()).hexdigest()


def test_walsh_rows_are_orthogonal_and_ordered():
    matrix = centroids.walsh_matrix()
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    assert (np.diff(matrix, axis=1) != 0).sum(1).tolist() == list(range(64))


@pytest.mark.parametrize("rows", [[], [(1, [0.25] * 64), (2, [0.5] * 64)]])
def test_fewer_vectors_than_centroids(spark, rows):
    vectors = centroids.usable(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found, final = centroids.cluster(vectors)
    assert len(final) == len(rows)
    assert {r["id"]: r["distance"] for r in found.collect()} == {i: 0 for i, _ in rows}
