"""Embedding links against brute force, also with several shards per label."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from saleslake.llm import vector_links


def _slow(rows, least=0.93):
    """Compares every pair of one label in double precision."""
    n = len(rows)
    links = [set() for _ in range(n)]
    sound = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for label in {rows[i][2] for i in sound}:
        mine = [i for i in sound if rows[i][2] == label]
        unit = np.array([rows[i][1] for i in mine], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(unit @ unit.T >= least)):
            if a != b:
                links[mine[a]].add(mine[b])
    found = []
    for i in range(n):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        found.append((rows[i][0], len(links[i]), min(rows[j][0] for j in reached)))
    return sorted(found)


def _clusters(seed=3):
    """Made-up vectors: dense groups, chains of small turns, copies and noise."""
    rnd = np.random.default_rng(seed)
    vectors = list(rnd.normal(size=(300, 12)))
    for centre in rnd.normal(size=(6, 12)):
        vectors += [centre + rnd.normal(size=12) * 0.12 for _ in range(50)] + [centre] * 5
    return [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("shard", [100, 20_000])
def test_brute_force(spark, shard):
    rows = _clusters()
    odd = [(1000, None, 0), (1001, [0.0] * 12, 0), (1002, [1.0] * 11 + [None], 0), (1003, [float("nan")] * 12, 0), (1004, [1.0] * 12, None), (1005, [float("inf")] + [1.0] * 11, 1), (1006, [], 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, n_links int")
    got = vector_links.near_vectors(frame, shard=shard).collect()
    want = _slow(rows + odd)
    found, true = sum(r.n_links for r in got), sum(w[1] for w in want)
    assert 0.98 * true <= found <= true
    assert [(r.vec_id, r.component_id) for r in sorted(got)] == [(w[0], w[2]) for w in want]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_stored_embeddings(spark, data_root):
    root = str(data_root / "odd")
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = vector_links.embedding_groups(spark, root).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, got)) == _slow([tuple(r) for r in table])
    assert vector_links.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet").limit(0)).collect() == []


@pytest.mark.parametrize("within", [True, False])
def test_audit_notices_missed_links_where_few_exist(monkeypatch, within):
    """Made-up vectors with a single near pair, and a graph whose narrow beams find only identical vectors."""

    class Narrow(vector_links.SmallWorld):
        def within(self, queries, beam, least):
            return super().within(queries, beam, least if beam >= 128 else 0.9999)

    monkeypatch.setattr(vector_links, "SmallWorld", Narrow)
    rnd = np.random.default_rng(4)
    tree, others = rnd.normal(size=(2, 1000, 32))
    queries = tree if within else others
    queries[501] = tree[7] + rnd.normal(size=32) * 0.05
    tree, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (tree, queries))
    batches, share = vector_links.audited_links(tree, queries, 0.93)
    assert (501, 7) in {pair for q, t in batches for pair in zip(q.tolist(), t.tolist())} and share >= 0.98


def test_shard_is_compared_exactly_if_no_beam_finds_enough(monkeypatch):
    class Blind(vector_links.SmallWorld):
        def within(self, queries, beam, least):
            return super().within(queries, beam, 0.9999)

    monkeypatch.setattr(vector_links, "SmallWorld", Blind)
    unit = np.array([v for _, v, _ in _clusters()])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    batches, share = vector_links.audited_links(unit, unit, 0.93)
    assert share == 1 and sum(len(q) for q, _ in batches) == (unit @ unit.T >= 0.93).sum()


def test_dense_shard_needs_little_memory():
    """All of 8,000 made-up vectors lie near each other, which makes 64 million pairs."""
    unit = 1 + np.random.default_rng(0).normal(size=(8000, 16)) * 0.05
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    tracemalloc.start()
    batches, _ = vector_links.audited_links(unit, unit, 0.93)
    assert sum(len(q) for q, _ in batches) >= 0.98 * len(unit) ** 2
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()
