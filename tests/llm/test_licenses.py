"""License scans against a plain search for phrases."""

from __future__ import annotations

import re

from saleslake.llm import licenses

BASE = {t.key: t.label for t in licenses.PHRASES}


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _all_labels(text):
    """Labels of all key phrases in the text."""
    line = f" {' '.join(_words(text))} "
    templates = licenses.PHRASES + licenses.NOTICES + licenses.BODIES
    return ",".join(sorted({t.label for t in templates if f" {t.key} " in line}))


def _slow(text):
    """Compares every phrase at every word."""
    words = _words(text)
    at, labels = [], set()
    for phrase, label in BASE.items():
        p = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        at += found
        labels |= {label} if found else set()
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = licenses.license_notices(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _slow(texts[r.doc_id])
        assert r.labels == _all_labels(texts[r.doc_id])
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.n_base > 0)
    assert any("apache-2.0" in r.labels for r in rows) and any("cc-by-nc" in r.labels for r in rows)


def test_odd_rows(spark):
    texts = [None, "", "MIT LICENSE", "the mit-License; mit\nlicense mit", "mité license", "cc by " * 60_000, "KMIT License", "gnu general public", "mit license mit license", "Under BSD license"]
    docs = spark.createDataFrame([(i // 2, t, 0.5, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, words string")
    rows = licenses.scan(docs).collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [_slow(t) for t in texts]
    assert [r.labels for r in rows] == [_all_labels(t) for t in texts]
    assert rows[-1].labels == "bsd" and rows[-1].base_labels == ""
    assert licenses.scan(docs.limit(0)).collect() == []


def test_key_phrase_alone_gives_the_label(spark):
    """Whatever the corpus: here "licensed", "under" and "nc" are rare or common."""
    texts = ["CC BY-NC 4.0", "CC BY-ND 4.0", "Licensed under CC BY-ND 4.0", "Apache License, Version 2.0", "cc by"]
    for others in (["by nc nd sa version 2"] * 50, ["licensed under the"] * 50):
        docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
        rows = sorted(licenses.scan(docs).collect())[: len(texts)]
        assert [r.labels for r in rows] == ["cc-by,cc-by-nc", "cc-by,cc-by-nd", "cc-by,cc-by-nd", "apache,apache-2.0", "cc-by"]


def test_license_bodies_without_their_titles(spark):
    """Body texts give the license's label, and a partly quoted one scores less."""
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"
    bsd = "* Redistributions of source code must retain the above copyright notice."
    texts = [mit, bsd, "any person obtaining a copy of this software", "any person obtaining this software", f"{bsd} MIT License. {mit}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.scan(docs).collect())
    assert [(r.base_labels, r.labels) for r in rows] == [("", "mit"), ("", "bsd"), ("", "mit"), ("", ""), ("mit", "bsd,mit")]
    assert rows[0].score == rows[1].score == 1.0 and 0 < rows[2].score < 1 and rows[3].score == 0
