"""Sharding: near equal bytes, gapless slots, equal texts together."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pytest

from saleslake.llm import sharding


def _check(rows, shards):
    by = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < shards
        by[r.shard].append(r)
    for members in by.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r.size for r in by[s]) for s in range(shards)]
    fair, largest = sum(sizes) / shards, max(r.size for r in rows)
    assert max(sizes) <= fair + largest and min(sizes) >= fair - largest
    groups = defaultdict(list)
    for r in rows:
        groups[r.text_crc32, r.size].append(r)
    for members in groups.values():
        assert len({r.shard for r in members}) == 1 or sum(r.size for r in members) > fair
    return sizes


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_documents(spark, data_root, scale):
    root = str(data_root / scale)
    rows = sharding.corpus_shards(spark, root).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, crc32(raw))
    _check(rows, 40)


def test_one_text_fills_half_the_corpus(spark):
    texts = ["same text"] * 3000 + [f"text {i}" for i in range(2000)] + [None, "", "x" * 300_000]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard(docs, 5).collect()
    assert len(rows) == len(texts)
    _check(rows, 5)
    small = docs.where("text != 'same text'")
    homes = defaultdict(set)
    for r in sharding.shard(small.unionAll(small), 3).collect():
        homes[r.text_crc32].add(r.shard)
    # Only the two copies of the long text exceed a shard together.
    assert [crc for crc, h in homes.items() if len(h) > 1] in ([], [crc32(b"x" * 300_000)])
    assert sharding.shard(docs.limit(0), 5).collect() == []
