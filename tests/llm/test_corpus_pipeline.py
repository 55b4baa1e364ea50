"""The stages in a row, on stored documents and on an empty table."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf, scratch):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf).write.parquet(str(scratch / str(i)))
        docs = spark.read.parquet(str(scratch / str(i)))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts[1] >= 0.98 * counts[0] and counts[1] > counts[2] >= counts[3]
    assert docs.select("doc_id").distinct().count() == counts[3]
    assert docs.selectExpr("sum(size(ids)) = sum(length)").first()[0]


def test_no_documents(spark, sf, scratch):
    spark.read.parquet(f"{sf}/documents.parquet").limit(0).write.parquet(str(scratch / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0


def test_language_stage_without_labels(spark, sf):
    """Made-up rows: nothing to learn from, so all texts with letters stay; ids repeat and are null."""
    rows = [(1, "some words", None), (1, "some words", None), (None, "été", None), (2, None, "en"), (3, "", None), (4, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, sf)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:3], key=str)
