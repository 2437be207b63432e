import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from duebook.llm import jobs
from duebook.llm.centroids import assign, clustered, whole_vectors


def plain(rows, k, rounds, dims=64):
    """The same clusters by comparing every vector with every centroid each round."""
    kept = [(key, tuple(math.floor(256 * x) for x in v)) for key, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), *row))
    centroids = [v for _, v in order[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((gap(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [tuple(sum(x) // len(g) for x in zip(*g, strict=True)) if g else c for g, c in zip(groups, centroids, strict=True)]
    found = [(key, *nearest(v)[::-1]) for key, v in kept]
    return found, centroids


def test_whole_table(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found, centroids = plain(rows, 40, 5)
    within = {j: sum(d for _, c, d in found if c == j) for j in range(40)}
    expected = [(key, c, d, within[c], sum(within.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for key, c, d in found]
    assert sorted(map(tuple, jobs.vector_clusters(spark, folder).collect())) == sorted(expected)


def test_bounds_never_change_a_result():
    """Centroids that drift, jump and come back, with vectors that repeat and lie between two of them."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.integers(-20, 20, (300, 3)), 2, axis=0)
    centroids = rng.integers(-20, 20, (7, 3))
    history = centroids[None]
    state = np.zeros(600, np.int64), np.zeros(600), np.full(600, -1)
    skipped = 0
    for turn in range(12):
        cluster, distance, second, seen = assign(vectors, *state, history)
        full = ((vectors[:, None] - history[-1]) ** 2).sum(2)
        assert (cluster == full.argmin(1)).all() and (distance == full.min(1)).all()
        skipped += (seen < turn).sum()
        state = cluster, second, seen
        step = -history[-1] + centroids if turn % 4 == 3 else rng.integers(-1, 2, (7, 3))
        history = np.concatenate([history, (history[-1] + step)[None]])
    assert skipped > 0


def test_odd_rows(spark):
    one, nan = [1.0] * 4, [1.0, float("nan"), 0.0, 0.0]
    rows = [(1, one), (1, one), (2, one), (None, [5.0] * 4), (3, None), (4, []), (5, [1.0] * 3), (6, nan), (7, [1.0, None, 0.0, 0.0]), (8, [-1e30, 3e38, 0.0, 0.0]), (9, [float("inf")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({name: F.lit("x") for name in ("key", "vector", "cluster", "distance", "second", "seen")})
    vectors = whole_vectors(table, 4, 256)
    result, centroids = clustered(vectors, 40, 3, F.col("vec_id"))
    assert sorted((row["vec_id"] or 0) for row in result.collect()) == [0, 1, 1, 2, 8]
    assert len(centroids) == 5 and {row["distance"] for row in result.collect()} == {0}
    empty, _ = clustered(vectors.limit(0), 40, 3, F.col("vec_id"))
    assert empty.count() == 0
    assert jobs.cluster_report(vectors.limit(0), 40, 3, F.col("vec_id")).count() == 0
