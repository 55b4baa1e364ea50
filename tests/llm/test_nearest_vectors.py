"""Nearest vectors against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm.nearest_vectors import _rotation, embedding_neighbours, nearest_vectors, scan


def _slow(rows, asked, k=5):
    """All neighbours of each query, nearest first."""
    sound = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    size = max((len(v) for _, v in sound), default=0)
    sound = [(i, np.array([*v, *[0.0] * (size - len(v))])) for i, v in sound]
    found = {}
    for q, a in sound:
        if asked(q):
            near = sorted((-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in sound if i != q)
            found[q] = [(i, -s) for s, i in near[:k]]
    return found


def _recall(got, want, k=5):
    """The share of true scores reached; also checks ranks and that scores belong to their rows."""
    answers = {q: [] for q in want}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        answers[r.query_id].append(r)
    hits = 0
    for q, near in want.items():
        assert [r.rank for r in answers[q]] == list(range(1, len(near) + 1))
        assert len({r.vec_id for r in answers[q]} | {q}) == len(near) + 1
        keys = [(-r.score, r.vec_id) for r in answers[q]]
        assert keys == sorted(keys)
        hits += sum(r.score >= near[-1][1] - 1e-9 for r in answers[q])
    return hits / max(1, sum(map(len, want.values())))


def test_given_embeddings(spark, sf):
    table = spark.read.parquet(f"{sf}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = embedding_neighbours(spark, sf).collect()
    assert _recall(got, _slow(rows, lambda i: i % 50 == 0)) >= 0.95
    vectors = dict(rows)
    for r in got[:50]:
        a, b = np.array(vectors[r.query_id]), np.array(vectors[r.vec_id])
        assert r.score == pytest.approx(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), abs=1e-12)


def test_odd_rows(spark):
    """Made-up vectors: a third are equal, some are null, zero, shorter or not finite; ids are missing or repeat; a column clashes."""
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=20).tolist()) for i in range(200)] + [(i, [1.0] * 20) for i in range(200, 320)]
    rows += [(400, None), (410, []), (420, [0.0] * 20), (430, [1.0, None]), (440, [math.nan] * 20), (450, [math.inf] * 20), (460, [2.0, 1.0])]
    rows += [(None, [1.0] * 20), (30, rows[30][1]), (300, [1.0] * 20)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string")
    got = nearest_vectors(frame, F.col("vec_id") % 10 == 0, cell=50).collect()
    want = _slow(rows, lambda i: i % 10 == 0)
    assert _recall(got, want) >= 0.95
    same = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (200, 300)}
    assert same == {200: [201, 202, 203, 204, 205], 300: [200, 201, 202, 203, 204]}
    few = frame.where("vec_id in (0, 7, 400)")
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(few, F.lit(True)).orderBy("query_id").collect()] == [(0, 7), (7, 0)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).collect() == nearest_vectors(frame, F.lit(False)).collect() == []


def test_scan_without_doubt_is_exact():
    draw = np.random.default_rng(1)
    rows, queries = (draw.normal(size=(n, 40)) @ _rotation(40) for n in (5000, 300))
    rows, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, queries))
    who, at = scan(rows, queries, np.full(300, 4.1), 6, float("inf"))
    want = np.sort(np.argsort(-(queries @ rows.T), axis=1)[:, :6], axis=1)
    assert (np.sort(at[np.argsort(who, kind="stable")].reshape(300, 6), axis=1) == want).all()
