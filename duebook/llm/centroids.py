"""Clusters of vectors around centroids, with every assignment exact.

A vector remembers its distance to the second nearest centroid from the round
in which all centroids were last looked at.  In a later round no other centroid
can be nearer than that distance less the way which the fastest centroid is now
away from where it stood then.  That is one straight line between two entries of
the centroids' history, shorter than the sum of the steps in between.  Where the
bound can't tell, all centroids are looked at again.

All components are whole numbers, so distances, sums and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.staging import staged

#: Components are cut to this size, so that squared distances fit 64 bits.
LARGEST = 2**26
#: What a bound must clear beyond rounding errors of square roots.
MARGIN = 1e-6


def whole_vectors(rows: DataFrame, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``vector``: each component times ``scale``, rounded down.

    Vectors of another length and those with nulls, NaNs or infinite components
    are left out."""
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return rows.filter((F.size(vector_col) == dims) & ~unusable).select(id_col, whole.alias("vector"))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of every vector to every centroid, as exact integers."""
    return (vectors * vectors).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids * centroids).sum(1)


def assign(vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, seen: np.ndarray, history: np.ndarray):
    """Nearest centroid in the last entry of ``history`` for every vector.

    ``cluster`` is where the vector was, ``second`` its distance to the nearest
    other centroid in round ``seen``, when all were last compared (-1: never).
    Returns cluster, squared distance, and the new ``second`` and ``seen``."""
    now, centroids = len(history) - 1, history[-1]
    cluster, second, seen = cluster.copy(), second.copy(), seen.copy()
    gap = vectors - centroids[cluster]
    distance = (gap * gap).sum(1)
    moved = np.sqrt(((history - centroids).astype(float) ** 2).sum(2))
    others = np.array([[np.delete(way, own).max(initial=0.0) for own in range(len(centroids))] for way in moved])
    unsure = (seen < 0) | (np.sqrt(distance.astype(float)) + MARGIN * (1 + second) >= second - others[seen, cluster])
    if unsure.any():
        full = distances(vectors[unsure], centroids)
        nearest = full.argmin(1)
        rows = np.arange(len(full))
        distance[unsure], cluster[unsure] = full[rows, nearest], nearest
        full[rows, nearest] = np.iinfo(np.int64).max
        second[unsure] = np.sqrt(full.min(1).astype(float))
        seen[unsure] = now
    return cluster, distance, second, seen


def _assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """All vectors with their cluster under the newest centroids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            state = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cluster", "second", "seen"))
            made = [pa.array(values) for values in assign(vectors, *state, history)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("vector"), *made], ["key", "vector", "cluster", "distance", "second", "seen"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "vector", "cluster", "second", "seen").mapInArrow(run, f"key {key}, vector array<int>, cluster long, distance long, second double, seen long")


def clustered(vectors: DataFrame, k: int, rounds: int, order: Column, id_col: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``k`` centroids, which move ``rounds`` times.

    ``vectors`` are those of `whole_vectors`.  The first ``k`` by ``order`` (ties:
    by id and components) are the first centroids.  Each round moves every
    centroid to the mean of its vectors, rounded down; one without vectors stays.
    Of equally near centroids the one with the smaller number counts.

    Returns ``id_col``, ``cluster`` and ``distance`` (squared) of every vector, and
    the last centroids.  Repeated rows stay; with fewer than ``k`` vectors there
    are as many centroids as vectors, and an empty table gives an empty result.
    """
    first = vectors.orderBy(order, id_col, "vector").limit(k).collect()
    history = np.array([[row["vector"] for row in first]], np.int64)
    none = {"cluster": F.lit(0).cast("long"), "second": F.lit(0.0), "seen": F.lit(-1).cast("long")}
    rows = vectors.withColumnRenamed(id_col, "key").withColumns(none)
    if first:
        dims = history.shape[2]
        for turn in range(rounds + 1):
            rows = staged(_assigned(rows, history), "clusters")
            if turn == rounds:
                break
            centroids = history[-1].copy()
            for cluster, size, *sums in rows.groupBy("cluster").agg(F.count("*"), *(F.sum(F.col("vector")[d]) for d in range(dims))).collect():
                centroids[cluster] = [total // size for total in sums]
            history = np.concatenate([history, centroids[None]])
    else:
        rows = rows.withColumn("distance", F.lit(0).cast("long"))
    return rows.select(F.col("key").alias(id_col), F.col("cluster").cast("int").alias("cluster"), "distance"), history[-1]
