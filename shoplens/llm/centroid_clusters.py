"""Cluster vectors around centroids, with exact nearest centroids and exact means.

Components are scaled to integers, so that neither the order of rows nor the number
of tasks changes a result. The nearest centroid is found by a threshold algorithm:
each dimension has its list of centroid values, sorted once a round. From a vector's
own value, each list is walked outwards, nearest entries first, and a centroid's
exact distance is computed when it first turns up in any list. A centroid that no
list has shown yet is at least as far away in every dimension as the entry reached
there; once the sum of these squares exceeds the best exact distance, the search ends.

Tasks send sums per cluster and dimension, so what a round moves and what reaches
the driver depend on the number of centroids, not on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Vectors searched at a time.
BLOCK = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones, the smaller number."""
    k, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.full(len(vectors), k)
    rows, column = np.arange(len(vectors)), np.arange(dims)
    seen = np.zeros((len(vectors), k), dtype=bool)
    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in column], axis=1)
    below = above - 1
    while len(rows):
        own = vectors[rows]
        up = np.where(above < k, values[np.minimum(above, k - 1), column] - own, 4 * LARGEST)
        down = np.where(below >= 0, own - values[np.maximum(below, 0), column], 4 * LARGEST)
        rises = up <= down
        shown = np.zeros_like(seen)
        shown[np.arange(len(rows))[:, None], order[np.where(rises, above, below), column]] = True
        for c in range(k):
            new = np.flatnonzero(shown[:, c] & ~seen[:, c])
            distance = ((own[new] - centroids[c]) ** 2).sum(axis=1)
            at = rows[new]
            closer = (distance < best[at]) | ((distance == best[at]) & (c < cluster[at]))
            best[at[closer]], cluster[at[closer]] = distance[closer], c
        seen |= shown
        frontier = (np.minimum(up, down) ** 2).sum(axis=1)
        open_ = (frontier <= best[rows]) & ~seen.all(axis=1)
        above, below = (above + rises)[open_], (below - ~rises)[open_]
        rows, seen = rows[open_], seen[open_]
    return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch], dims: int, scale: float) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            flat = pc.list_flatten(part.column("vector")).to_numpy(zero_copy_only=False).reshape(-1, dims)
            yield part.column("id"), np.floor(flat * scale).astype(np.int64)


def _sum_up(centroids: np.ndarray, scale: float):
    """A task's vectors as sums: one row for each cluster and dimension."""
    k, dims = centroids.shape

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
        for _, vectors in _blocks(batches, dims, scale):
            cluster, _ = nearest(vectors, centroids)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(counts)
        columns = [np.repeat(used, dims), np.tile(np.arange(dims), len(used)), np.repeat(counts[used], dims), sums[used].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "dim", "n", "total"])

    return sum_up


def _assign(centroids: np.ndarray, scale: float):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _blocks(batches, centroids.shape[1], scale):
            cluster, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

    return assign


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dims: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: float = 256.0,
    seed: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids, after ``rounds`` rounds of moving them.

    A component ``x`` counts as the integer ``floor(scale * x)``. The first centroids
    are the vectors whose ids, written after ``seed`` and a colon, have the smallest
    SHA-256. A round moves each centroid to the floor of its vectors' mean; one without vectors stays.

    Returns two tables. The first has a row for each vector: ``id``, ``cluster`` and
    ``distance`` (squared, to the final centroid). The second has a row for each cluster:
    ``cluster``, ``centroid``, ``n_vectors`` and ``inertia`` (the sum of its distances).

    Vectors are left out if they are null, don't have ``dims`` components, or have one that is null,
    not finite or so large that squared distances don't fit in 64 bits (about
    500,000 with the default scale). Rows with equal or missing ids are vectors of their own.
    With fewer vectors than ``clusters``, each starts as a centroid; an empty table gives two empty ones.
    Other columns are ignored. ``vectors`` is read ``rounds`` + 2 times, so store it first if it is costly to compute.
    """
    spark = vectors.sparkSession
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(LARGEST / scale)))
    usable = vectors.filter((F.size(vector) == dims) & fits).select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = usable.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([r.vector for r in first]).reshape(-1, dims) * scale).astype(np.int64)
    for _ in range(rounds if len(centroids) else 0):
        sums = usable.mapInArrow(_sum_up(centroids, scale), "cluster long, dim long, n long, total long")
        for r in sums.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            centroids[r.cluster, r.dim] = int(r.total) // r.n

    kind = usable.schema["id"].dataType.simpleString()
    assigned = usable.mapInArrow(_assign(centroids, scale), f"id {kind}, cluster int, distance long").checkpoint()
    found = assigned.groupBy("cluster").agg(F.count("*").alias("n_vectors"), F.sum("distance").alias("inertia"))
    table = spark.createDataFrame([(c, v.tolist()) for c, v in enumerate(centroids)], "cluster int, centroid array<long>")
    return assigned, table.join(found, "cluster", "left").fillna(0, ["n_vectors", "inertia"])
