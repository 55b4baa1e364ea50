"""Exact deduplication against SQL, digest collisions, odd rows and later deliveries."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from support import assert_same_bag

from saleslake.llm import exact_dedup

SCHEMA = "doc_id long, text string, file string, digest int"


def _stored(spark, folder, rows):
    """Rows as Parquet files, with extra columns whose names the operator also uses."""
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def _classes(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_matches_sql(spark, sf):
    assert_same_bag(exact_dedup.exact_copies(spark, sf), sf, exact_dedup.EXACT_COPIES_SQL)


def test_odd_rows(spark, scratch):
    long = "word " * 200_000
    docs = _stored(spark, scratch / "d", [(5, "a  b"), (2, "a\tb"), (9, None), (7, ""), (None, "a b"), (3, long), (4, long), (6, "c"), (6, "c")])
    got = Counter(map(tuple, exact_dedup.deduplicate(docs).select("doc_id", "keep_id", "group_size", "kept").collect()))
    assert got == Counter(
        [(5, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (9, 7, 2, False), (7, 7, 2, True)]
        + [(3, 3, 2, True), (4, 3, 2, False), (6, 6, 2, True), (6, 6, 2, False)]
    )
    kept = exact_dedup.without_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6, 7]
    assert kept.columns == docs.columns


def test_empty_table(spark, scratch):
    assert exact_dedup.deduplicate(_stored(spark, scratch / "d", [])).collect() == []


def test_texts_that_share_a_digest_stay_apart(spark, scratch):
    docs = _stored(spark, scratch / "d", [(1, "aa"), (2, "bb"), (3, "bb"), (4, "aa"), (5, "c")])
    got = exact_dedup.deduplicate(docs, digest=lambda t: F.length(t).cast("string"))
    assert _classes(got) == {(1, 1, 2, True), (4, 1, 2, False), (2, 2, 2, True), (3, 2, 2, False), (5, 5, 1, True)}


def test_later_delivery_meets_the_same_state(spark, scratch):
    first = _stored(spark, scratch / "one", [(1, "a"), (2, "b")])
    exact_dedup.deduplicate(first, str(scratch / "state"))
    second = _stored(spark, scratch / "two", [(3, "a"), (4, "c")])
    got = exact_dedup.deduplicate(second, str(scratch / "state"), archive=first)
    assert _classes(got) == {(3, 1, 2, False), (4, 4, 1, True)}
