"""Packing: exact ids, whole documents, gapless sequences and little padding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from saleslake.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(packing.default_tokenizer())


def _check_sequences(rows, size=2048):
    """Gapless from 0, within the size; returns the share of padding."""
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    assert sorted(by) == list(range(len(by)))
    total = padding = 0
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= size
        total += end
        padding += 0 if end & (end - 1) == 0 else size - end
    return padding / max(1, total + padding)


def test_documents(spark, sf, tokenizer):
    rows = packing.training_sequences(spark, sf).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == docs.keys()
    for doc_id, text in docs.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert _check_sequences(rows) < 0.03


def test_odd_rows(spark, tokenizer):
    texts = [None, "", " ", "a  b\n\n  c \n", "x<|endoftext|> y", "\x1c!\x1c a", "long  " * 300_000, "éà ü  z", "a" * 5000, "dup", "dup"]
    docs = spark.createDataFrame([(min(i, 9), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.packed_documents(docs, packing.default_tokenizer()).collect()
    want = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for t in texts[:9])
    parts = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        parts[r.doc_id] += r.ids
    assert Counter(tuple(parts[i]) for i in range(9)) == want
    _check_sequences(rows)
    assert packing.packed_documents(docs.limit(0), packing.default_tokenizer()).collect() == []


def test_patterns_use_every_piece_once():
    rnd = random.Random(3)
    for _ in range(50):
        histogram = {n: rnd.randrange(1, 500) for n in rnd.sample(range(1, 65), 20)}
        patterns = packing.pack_patterns(histogram, 64)
        used = Counter()
        for count, lengths in patterns:
            assert count > 0 and sum(n * t for n, t in lengths.items()) <= 64
            for n, t in lengths.items():
                used[n] += count * t
        assert used == histogram
