"""SimHash groups against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from saleslake.llm import simhash


def _slow_fingerprint(text, width=3):
    """Counts each bit of each shingle hash in plain Python."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_groups(rows, radius=3):
    """Joins every pair of rows within the radius."""
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    prints = np.array([_slow_fingerprint(t) for _, t in rows], np.uint64)
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= radius) + i + 1:
            root[find(int(j))] = find(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((rows[i][0], f"{int(prints[i]):016x}", least[find(i)]) for i in range(len(rows)))


def test_documents_match_brute_force(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, simhash.simhash_groups(spark, sf).collect())) == _slow_groups(rows)


def test_odd_rows(spark, scratch):
    rows = [(4, None), (3, ""), (7, " \n"), (1, "One"), (2, "one"), (5, "one two"), (6, "x " * 70_000), (6, "x " * 70_000), (8, "é É")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")), "component_id")
    assert sorted(map(tuple, got.collect())) == _slow_groups(rows)
    docs.write.parquet(f"{scratch}/docs")
    assert sorted(r.doc_id for r in simhash.one_per_group(spark.read.parquet(f"{scratch}/docs")).collect()) == [1, 3, 5, 6, 8]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_one_row_stays_per_group_if_ids_repeat_or_are_missing(spark, scratch):
    copied, other, nameless = "one two three four", "quite another text of its own", "a text that nobody gave a number"
    rows = [(2, copied), (1, copied), (2, other), (None, copied), (None, nameless), (None, nameless), (1, copied)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    kept = simhash.one_per_group(spark.read.parquet(f"{scratch}/docs"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, copied), (2, other), (None, nameless)]


@pytest.mark.parametrize("cell", [7, 2048])
def test_trees_of_any_size_link_the_same(spark, cell):
    """Made-up fingerprints: chains of small changes around a few centres, and noise."""
    rnd = random.Random(1)
    prints = {0, 2**64 - 1} | {rnd.getrandbits(64) for _ in range(200)}
    for centre in list(prints)[:6]:
        for _ in range(60):
            centre ^= 1 << rnd.randrange(64)
            prints.add(centre)
    values = np.array(sorted(prints), np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [(r.src, r.dst) for r in simhash.near_links(frame, 3, cell).collect()]
    root = {int(v): int(v) for v in values.view(np.int64)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert (a ^ b) & (2**64 - 1) != 0
        root[find(a)] = find(b)
    groups = {v: find(v) for v in root}
    for i, v in enumerate(values):
        for w in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ v) <= 3]:
            assert groups[int(v.view(np.int64))] == groups[int(w.view(np.int64))]
    assert len(set(groups.values())) >= 190
