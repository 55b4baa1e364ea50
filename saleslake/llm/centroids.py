"""Clusters of vectors around centroids, in exact integer arithmetic.

Each vector's distances to a few fixed pivots are measured once and kept beside
it. In every round the triangle inequality turns them into a lower bound for the
distance to each centroid, and only centroids whose bound is within the best
distance found so far are compared component by component. All sums and squared
distances are integers, so the clusters do not depend on partitions or order.

Rounds read the stored table and return one sum per partition and cluster; only
centroids and pivots reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, ship_package

# Larger components would overflow a squared distance of 64 bits.
LARGEST = 1 << 27


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances to one point."""
    gaps = vectors - point
    return np.einsum("nd,nd->n", gaps, gaps)


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points: the first, then each time the one farthest from those chosen."""
    chosen = points[:1]
    least = _distances(points, points[0]) if len(points) else np.empty(0)
    while len(chosen) < n and least.any():
        chosen = np.concatenate([chosen, points[least.argmax()][None]])
        least = np.minimum(least, _distances(points, chosen[-1]))
    return chosen


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance.

    ``to_pivots`` holds the vectors' distances to the pivots.
    """
    between = np.sqrt(np.stack([_distances(centroids, p) for p in pivots], axis=1))
    bounds = np.zeros((len(vectors), len(centroids)))
    for j in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, j, None] - between[:, j]), out=bounds)
    # A bound gives way a little, so that rounding never rules out a centroid.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-5, 0) ** 2
    cluster = bounds.argmin(axis=1)
    gaps = vectors - centroids[cluster]
    distance = np.einsum("nd,nd->n", gaps, gaps)
    tried = cluster.copy()
    for c, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, c] <= distance) & (tried != c))
        found = _distances(vectors[open_], centroid)
        closer = (found < distance[open_]) | ((found == distance[open_]) & (c < cluster[open_]))
        cluster[open_[closer]], distance[open_[closer]] = c, found[closer]
    return cluster, distance


def centroid_clusters(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, pivots: int = 8, sample: int = 256
) -> DataFrame:
    """The cluster of each row of ``vectors`` (columns vec_id and embedding; others are ignored).

    Rows take part if their embedding has ``size`` components, none of them
    null or non-finite; each component x becomes floor(``scale`` * x). Rows
    with such a number of 2**27 or more (or as far below zero) are left out, as
    their distances would not fit 64 bits. The first centroids are the rows
    whose '<seed>:<vec_id>' has the smallest SHA-256, in that order; a row
    without vec_id joins a cluster but never starts one. With fewer rows than
    ``clusters`` there are fewer clusters; an empty table gives no rows.

    Each round moves every centroid to the floor of its vectors' mean; one
    without vectors stays. Pivots come from the first ``sample`` rows of the
    same order and change only the speed.

    Returns vec_id, cluster, distance (squared, to the final centroid),
    cluster_inertia and inertia (distances summed over the cluster and over
    all) and centroid_sha256 (of the centroid's components, comma-joined).
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    fits = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST) & (x < LARGEST))
    whole = vectors.select("vec_id", scaled.alias("v")).where((F.size("v") == size) & fits)
    whole = whole.select("vec_id", F.transform("v", lambda x: F.floor(x)).alias("v"))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = whole.orderBy(draw.asc_nulls_last(), "v").limit(max(sample, clusters)).collect()
    centroids = np.array([r.v for r in drawn if r.vec_id is not None][:clusters], np.int64).reshape(-1, size)
    fixed = _far_apart(np.array([r.v for r in drawn], np.int64).reshape(-1, size), pivots)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), size)
            to_pivots = np.sqrt(np.stack([_distances(v, p) for p in fixed], axis=1))
            kept = pa.FixedSizeListArray.from_arrays(pa.array(v.astype(np.int32).ravel()), size).cast(pa.list_(pa.int32()))
            near = pa.FixedSizeListArray.from_arrays(pa.array(to_pivots.ravel()), len(fixed)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), kept, near], ["vec_id", "v", "to_pivots"])

    vec_id = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}"
    table = whole.mapInArrow(measured, f"{vec_id}, v array<int>, to_pivots array<double>").checkpoint()

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            v = _matrix(batch.column(1), size).astype(np.int64)
            yield batch.column(0), v, *nearest(v, _matrix(batch.column(2), len(fixed)), centroids, fixed)

    def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row per cluster of the partition: number of vectors and componentwise sums."""
        n, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
        for _, v, cluster, _ in assigned(batches, centroids):
            n += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += v[cluster == c].sum(axis=0)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    for _ in range(rounds):
        found = table.mapInArrow(lambda b, c=centroids: sums(b, c), "cluster long, n long, total array<long>")
        means = found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total"))
        moved = centroids.copy()
        for r in means.collect():
            moved[r.cluster] = [t // r.n for t in r.total]
        if (moved == centroids).all():
            break
        centroids = moved

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    members = table.mapInArrow(placed, f"{vec_id}, cluster int, distance long").checkpoint()
    inertia = {r.cluster: r.inertia for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    return members.join(F.broadcast(spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return centroid_clusters(load(spark, root, "embeddings"))
