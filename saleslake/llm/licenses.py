"""License notices and license bodies found by a positional index of rare words.

The index lists for each word where it stands in which license template. Every
text is read once; what stays are the places of the words in the index. How
many texts hold each of them says which are rare. A template is a candidate
only in texts that hold the rarest word of its mandatory key phrase. There, each
place of a word minus its place in the template votes for a start of the
template; where all words of the key phrase vote for the same start, it stands
in full and gives the license's label. How many of the other words agree only
changes the score.

Only built-in functions run, each row on its own: no text or place is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.tables import load
from saleslake.session import checkpoint_root

# A word is a run of ASCII letters, digits and any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KELVIN = "\u212a"  # the only character beyond ASCII whose lower case is one ASCII letter


@dataclass(frozen=True)
class Template:
    """A license label, its mandatory key phrase and the usual notice around it (lower-case words)."""

    label: str
    key: str
    notice: str = ""

    @property
    def words(self) -> list[tuple[str, int]]:
        """The notice's words with their places relative to the key phrase's first word."""
        notice, key = (self.notice or self.key).split(), self.key.split()
        start = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
        return [(w, i - start) for i, w in enumerate(notice)]


PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
NOTICES = (
    Template("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Template("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Template("cc-by-nd", "cc by nd", "licensed under cc by nd"),
)


BODIES = (
    Template("mit", "any person obtaining a copy of this software", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistributions of source code must retain", "redistributions of source code must retain the above copyright notice"),
    Template("isc", "distribute this software for any purpose with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("zlib", "the origin of this software must not be misrepresented"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
)


def _lists(rows: list[list[Column]], kind: str) -> Column:
    """A constant list of lists, one for each word of the index."""
    return F.array(*[F.array(*row).cast(f"array<{kind}>") for row in rows])


def scan(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES + BODIES) -> DataFrame:
    """Finds licenses in every row of ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id, n_words, n_base (places of all ``phrases``), first_word and
    last_word (the least and greatest such place, words from 0; else null),
    base_labels (of the phrases), labels (also of the ``notices`` whose key
    phrase occurs) and score, the greatest share of a found template's words
    that agree, else 0. Case of A-Z is ignored. A null text equals an empty
    one: no words and no labels.
    """
    checkpoint_root(docs.sparkSession)
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w, _ in t.words})
    codes = len(vocabulary)
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(KELVIN), F.lit("ß"))
    known = F.array(*map(F.lit, vocabulary))
    coded = F.transform(
        "words",
        lambda w, i: F.when(F.lower(w).isin(vocabulary), i.cast("long") * codes + F.array_position(known, F.lower(w)) - 1),
    )
    found = (
        docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(coded).alias("hits"))
        .select("*", F.array_distinct(F.transform("hits", lambda h: h % codes)).alias("held"))
        .checkpoint()
    )
    texts = {r["code"]: r["count"] for r in found.select(F.explode("held").alias("code")).groupBy("code").count().collect()}  # a row per template word
    rarest = [min(t.key.split(), key=lambda w: (texts.get(vocabulary.index(w), 0), w)) for t in templates]

    # Votes for a start of template t end in 2t if from the key phrase, else in 2t + 1, so that sorting puts them side by side.
    ends = 2 * len(templates)
    lengths = [len(t.key.split()) for t in templates]
    anchors = _lists([[F.lit(t) for t, r in enumerate(rarest) if r == w] for w in vocabulary], "int")
    postings = _lists(
        [
            [F.struct(F.lit(t), F.lit(o), F.lit(2 * t + (not 0 <= o < lengths[t]))) for t, template in enumerate(templates) for v, o in template.words if v == w]
            for w in vocabulary
        ],
        "struct<template: int, place: int, ending: int>",
    )

    def votes(hit: Column) -> Column:
        mine = F.filter(F.get(postings, hit % codes), lambda p: F.array_contains("candidates", p["template"]))
        return F.transform(mine, lambda p: ((hit - hit % codes) / codes - p["place"]).cast("long") * ends + p["ending"])

    key_words = F.array(*[F.lit(n) for k in lengths for n in (k, None)])
    all_words = F.array(*[F.lit(len(t.words)) for t in templates for _ in range(2)])
    others = max(len(t.words) - k for t, k in zip(templates, lengths))

    def verified(vote: Column, i: Column) -> Column:
        """The template found, if this is the first of the votes of a whole key phrase."""
        ending = vote % ends
        after = i + F.get(key_words, ending)
        agree = sum((F.when(F.get("votes", after + j) == vote + 1, 1).otherwise(0) for j in range(others)), F.get(key_words, ending))
        place = ((vote - ending) / ends).cast("long")
        return F.when(F.get("votes", after - 1) == vote, F.struct(ending.alias("ending"), place.alias("place"), (agree / F.get(all_words, ending)).alias("share")))

    placed = (
        found.withColumn("candidates", F.flatten(F.transform("held", lambda c: F.get(anchors, c))))
        .withColumn("votes", F.when(F.size("candidates") > 0, F.sort_array(F.filter(F.flatten(F.transform("hits", votes)), lambda v: v >= 0))).otherwise(F.array().cast("array<long>")))
        .withColumn("all", F.array_compact(F.transform("votes", verified)))
        .withColumn("base", F.filter("all", lambda f: f["ending"] < 2 * len(phrases)))
    )
    names = F.array(*[F.lit(t.label) for t in templates for _ in range(2)])

    def labels(of: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(f"{of}.ending", lambda e: F.get(names, e)))), ",")

    return placed.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.place").alias("first_word"),
        F.array_max("base.place").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("all").alias("labels"),
        F.coalesce(F.array_max("all.share"), F.lit(0.0)).alias("score"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in all documents."""
    return scan(load(spark, root, "documents"))
