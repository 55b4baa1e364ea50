"""Speculative byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from saleslake.llm import bpe


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def coder():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return bpe.SpeculativeBPE(file.read())


def test_documents(spark, sf, library):
    rows = {r.doc_id: r for r in bpe.document_tokens(spark, sf).collect()}
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for d in docs:
        ids = library.encode(d.text or "", add_special_tokens=False).ids
        want = (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
        assert tuple(rows[d.doc_id])[1:] == want


def test_random_words(coder, library):
    """Random letters reach seams that natural words never show; pieces of the vocabulary make long tokens meet."""
    rnd = random.Random(5)
    pieces = [t.removesuffix("</w>") for t in rnd.sample(sorted(library.get_vocab()), 3000) if t.removesuffix("</w>").isascii() and t.removesuffix("</w>").isalpha() and t.removesuffix("</w>").islower()]
    words = ["".join(rnd.choices("aeinrstlo", k=rnd.randrange(1, 25))) for _ in range(4000)]
    words += ["".join(rnd.choices(pieces, k=rnd.randrange(1, 5))) for _ in range(8000)]
    for word, ids in zip(words, coder.words([w + bpe.END for w in words])):
        assert ids == library.encode(word, add_special_tokens=False).ids, word


def test_most_words_need_no_merging(coder, monkeypatch):
    merged = []
    monkeypatch.setattr(coder, "_exact", lambda w, f=coder._exact: merged.append(w) or f(w))
    words = "the quick brown fox jumps over a lazy dog while people watch from their windows".split()
    coder.words([w + bpe.END for w in words])
    assert len(merged) <= len(words) // 4


def test_odd_rows(spark, library):
    texts = [None, "", " \n ", "Don't SHOUT!!! 123", "a<|endoftext|>B <|startoftext|>", "ΣΑΣ İ ǅ ﬁ é", "\x1cab\x1d c\x85d e", "x" * 20_000, "word " * 300_000, "日本語 🙂🙂", "</w> <w>", "same", "same"]
    docs = spark.createDataFrame([(min(i, 11), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, bpe.default_tokenizer()), bpe.default_tokenizer()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, texts[r.doc_id][:40]
        assert r.text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), bpe.default_tokenizer()).collect() == []
