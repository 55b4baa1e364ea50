"""From raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor kept as Parquet from the session's shared
folder and works on all of it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import exact_dedup, language_id, packing, simhash
from saleslake.plans.tables import load
from saleslake.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those whose language the model can't tell.

    If no document has a language label, all those with letters stay.
    """
    return language_id.identified(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of equal texts."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: 3-word shingles, at most 3 differing bits."""
    return simhash.one_per_group(docs, width=3, radius=3)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all remaining documents, placed in sequences of at most 2,048."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-deduplication", distinct_contents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; returns the packed pieces."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = load(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
