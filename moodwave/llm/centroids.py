"""Clustering vectors around centroids with a table of pivot distances (LAESA).

Every vector's distances to a few fixed pivots are computed once and stored beside it.  In each
round the centroids' distances to the same pivots bound every distance between a
vector and a centroid from below: by the triangle inequality it is at least the difference of
their distances to any pivot.  Only centroids whose bound does not exceed the
distance to the most promising one get an exact integer distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.session import stored

#: Pivots, chosen far apart among this many vectors.
PIVOTS, SAMPLE = 12, 1024
#: Greatest absolute component, so that squared distances of up to 128 components fit 64 bits.
GREATEST = 1 << 27


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` numbers, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to n different vectors, each the farthest from those before."""
    chosen, nearest = [0], squares(vectors, vectors[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squares(vectors, p) for p in pivots], axis=1).astype(float))


def nearest_centroids(vectors: np.ndarray, distances: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, its squared distance, and how many distances were computed.

    ``distances`` are those of the vectors to the pivots.  Ties go to the first centroid.
    """
    bounds = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(distances.T, to_pivots(centroids, pivots).T):
        # The last term makes room for rounding.
        np.maximum(bounds, np.abs(own[:, None] - theirs) - 1e-12 * (own[:, None] + theirs), out=bounds)
    bounds *= bounds * (1 - 1e-12)
    cluster = bounds.argmin(axis=1)
    apart = vectors - centroids[cluster]
    best, computed = np.einsum("ij,ij->i", apart, apart), len(vectors)
    promising = cluster.copy()
    for c in range(len(centroids)):
        open_ = np.nonzero((bounds[:, c] <= best) & (promising != c))[0]
        found = squares(vectors[open_], centroids[c])
        better = (found < best[open_]) | (found == best[open_]) & (c < cluster[open_])
        cluster[open_[better]], best[open_[better]] = c, found[better]
        computed += len(open_)
    return cluster, best, computed


def cluster_vectors(vectors: DataFrame, width: int, k: int, rounds: int, order: str) -> DataFrame:
    """vec_id, cluster, squared distance, inertia of the cluster and of all, and the cluster's ``centroid``.

    ``vectors`` has vec_id and ``vector``, an array of ``width`` whole numbers up to ``GREATEST`` in size.  The
    first k vectors in the order of the SQL expression ``order`` (null last, then by their components) are the first centroids;
    repeated rows count each.  Every round assigns all vectors and moves each centroid that has any to the
    floor of their mean.  Rows that share a vec_id, or have none, are clustered each by itself.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("vector").cast("array<int>").alias("vector"))
    first = vectors.orderBy(F.expr(order).asc_nulls_last(), "vector").limit(max(k, SAMPLE)).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    sample = np.array([r.vector for r in first], np.int64)
    centroids, pivots = sample[:k], far_apart(sample, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = to_pivots(rows_of(batch["vector"], width).astype(np.int64), pivots)
            yield batch.append_column("pivots", pa.array(list(found), pa.list_(pa.float64())))

    table = stored(vectors.mapInArrow(measure, "vec_id long, vector array<int>, pivots array<double>"), "pivot-distances")

    def assigned(batches, centroids):
        for batch in batches:
            rows = rows_of(batch["vector"], width).astype(np.int64)
            yield batch, rows, *nearest_centroids(rows, rows_of(batch["pivots"], len(pivots)), centroids, pivots)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round; each task sends one sum a centroid and component."""
        def total(batches):
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, rows, cluster, _ in assigned(batches, centroids):
                sums += [rows[cluster == c].sum(axis=0) for c in range(len(centroids))]
                counts += np.bincount(cluster, minlength=len(centroids))
            cells = np.column_stack([sums, counts]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "total"])

        cells = np.zeros(len(centroids) * (width + 1), np.int64)
        for r in table.mapInArrow(total, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            cells[r.cell] = r.total
        cells = cells.reshape(len(centroids), width + 1)
        sums, counts = cells[:, :-1], cells[:, -1:]
        return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)

    for _ in range(rounds):
        centroids = moved(centroids)

    def place(batches):
        for batch, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    placed = stored(table.mapInArrow(place, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(c, x, sum(inertia.values()), centroids[c].tolist()) for c, x in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
