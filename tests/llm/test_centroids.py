"""Centroid clusters against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from saleslake.llm.centroids import _distances, centroid_clusters, embedding_clusters, nearest


def _slow_clusters(rows, clusters=8, rounds=10, size=64):
    """Compares every vector with every centroid."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        placed = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, placed) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    placed = assign()
    total = [sum(d for d, c in placed if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted([(i, c, d, total[c], sum(total), digests[c]) for (i, _), (d, c) in zip(kept, placed)], key=str)


def test_given_embeddings(spark, tiny):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_clusters(spark, tiny).collect()), key=str) == _slow_clusters(rows)


def test_odd_rows(spark):
    """Made-up vectors: ties, repeats, nulls, other lengths, negative parts, a clashing column."""
    rnd = random.Random(2)
    rows = [(i, [rnd.choice([-1.5, 0.0, 0.0004, 2.0]), float(i % 3)]) for i in range(60)] + [(3, [9.0, 9.0])] * 3
    rows += [(None, [1.0, 1.0]), (70, None), (71, []), (72, [1.0]), (73, [1.0, None]), (74, [math.nan, 1.0]), (75, [math.inf, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    got = centroid_clusters(frame, clusters=5, size=2)
    assert sorted(map(tuple, got.collect()), key=str) == _slow_clusters(rows, clusters=5, size=2)
    few = frame.where("vec_id in (0, 1, 70)")
    assert sorted(map(tuple, centroid_clusters(few, size=2).collect()), key=str) == _slow_clusters([r for r in rows if r[0] in (0, 1, 70)], size=2)
    assert centroid_clusters(frame.limit(0), size=2).collect() == []


def test_components_too_large_for_exact_distances_are_left_out(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [131_072.0]), (3, [-131_072.0]), (4, [1e300])], "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in centroid_clusters(frame, size=1).collect()) == [1, 3]


@pytest.mark.parametrize("pivots", [1, 4])
def test_pivots_change_nothing(pivots):
    draw = np.random.default_rng(pivots)
    vectors, centroids = (draw.integers(-9, 9, (n, 3)) for n in (400, 12))
    fixed = vectors[:pivots]
    to_pivots = np.sqrt(np.stack([_distances(vectors, p) for p in fixed], axis=1))
    cluster, distance = nearest(vectors, to_pivots, centroids, fixed)
    every = np.stack([_distances(vectors, c) for c in centroids], axis=1)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
