"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

from zlib import crc32

from saleslake.llm import language_id


def test_held_out_accuracy(spark, sf):
    found = {r.doc_id: r for r in language_id.document_languages(spark, sf).collect()}
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").collect()
    assert len(found) == len(docs)
    held = [d for d in docs if crc32(str(d.doc_id).encode()) % 5 == 0]
    assert all(found[d.doc_id].held_out == (crc32(str(d.doc_id).encode()) % 5 == 0) for d in docs)
    right = sum(found[d.doc_id].lang_pred == d.lang for d in held)
    assert right >= 0.98 * len(held), (right, len(held))
    assert sum(r.accepted for r in found.values()) >= 0.98 * len(found)


def test_odd_rows(spark):
    # Made-up sentences in two languages.
    rows = [(i, "the cat and the dog went with them", "en") for i in range(30)] + [(i, "der Hund und die Katze gehen nicht", "de") for i in range(30, 60)]
    odd = [(60, None, "en"), (61, "", "de"), (62, "123 !? 45", None), (63, "THE DOG", None), (None, "und die Katze " * 60_000, "de"), (63, "THE DOG", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id long, text string, lang string, score double")
    model = language_id.train(docs)
    got = [(r.doc_id, r.lang_pred) for r in language_id.predict(docs, model).collect()][len(rows) :]
    assert sorted(got, key=str) == sorted([(60, "und"), (61, "und"), (62, "und"), (63, "en"), (None, "de"), (63, "en")], key=str)
    kept = language_id.identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 63
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), model).collect() == []
