"""The trie of shared first turns against a plain one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from saleslake.llm.prefix_trie import shared_prefixes


def _slow_trie(rows, more=()):
    """Builds every prefix of every conversation as a tuple."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in more if c is not None and c not in turns}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    found = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return sorted(found, key=str)


def _same(got, rows, more=()):
    assert sorted(map(tuple, got.collect()), key=str) == _slow_trie(rows, more)


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("width", [1, 3, 8])
def test_random_conversations(spark, width):
    """Made-up chats of few distinct turns, up to twelve long."""
    rnd = random.Random(width)
    rows = [(c, t, rnd.choice(["user", "bot"]), rnd.choice(["a", "é😀"])) for c in range(150) for t in range(rnd.choice([1, 2, 5, 12]))]
    rows += [(c, t, "user", "x" * t) for c in range(500, 560) for t in range(7)]
    _same(shared_prefixes(spark.createDataFrame(rows, SCHEMA), width=width), rows)


def test_odd_rows(spark):
    """Made-up turns: nulls everywhere, ties, repeated rows, a long text, boundaries between role and text, clashing columns."""
    rows = [(1, None, None, None), (1, 0, "", "b"), (2, None, "", ""), (2, 0, "", "b"), (2, 0, "", "b"), (3, 5, "ab", "c"), (4, 5, "a", "bc")]
    rows += [(None, 1, "user", "lost"), (5, 1, "user", "z" * 300_000), (6, 1, "user", "z" * 300_000), (-7, 2, "user", "a"), (-7, 2, "user", "B")]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], f"{SCHEMA}, start int, n_convs int")
    more = [1, 9, 9, None, 10]
    _same(shared_prefixes(turns, spark.createDataFrame([(c,) for c in more], "conv_id long")), rows, more)
    assert shared_prefixes(turns.limit(0)).collect() == []


def test_given_conversations(spark, odd):
    given = spark.read.parquet(f"{odd}/conversations.parquet")
    _same(shared_prefixes(given), [tuple(r) for r in given.select("conv_id", "turn", "role", "text").collect()])
