"""Exact deduplication of texts as a stateful stream.

Every document leaves one small entry: the digest of its text, its identifier
and a locator (file and row) of its content. A streaming aggregation folds the
entries into keyed state that stays on disk (RocksDB) and never expires; per
digest it retains the first document in identifier order, where that
document's content lies, and how many share the digest. Entries of later
deliveries meet the same state, so a copy is recognised however late it comes.

A digest hit alone proves nothing: the texts of hits are compared, byte for
byte, with the text at the retained locator. Texts that only share the digest
form classes of their own.

Only built-in Spark functions run on the executors. The entries of one hot
digest are summed in the map tasks; joins on the digest have one state row per
digest on the other side, so adaptive execution can split a hot one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS_CONF = "spark.sql.streaming.internal.stateStore.partitions"
# Each state partition takes some MB of disk even when nearly empty, so their number follows the entries.
LEAST_PARTITIONS, ENTRIES_PER_PARTITION = 16, 1_000_000


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _retain(spark: SparkSession, entries: str, state: str) -> DataFrame:
    """Feeds the entry files not seen before into the state kept under ``state`` and returns the state's rows."""
    stored = spark.read.parquet(entries)
    schema = stored.schema
    partitions = max(LEAST_PARTITIONS, -(-stored.count() // ENTRIES_PER_PARTITION))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    folded = (
        spark.readStream.schema(schema)
        .parquet(entries)
        .groupBy("digest")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    )
    settings = {PROVIDER_CONF: ROCKSDB, PARTITIONS_CONF: str(partitions)}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = (
            folded.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    kept = spark.read.format("statestore").load(state)
    names = kept.schema["value"].dataType.names
    return kept.select(
        F.col("key.digest").alias("digest"), F.col(f"value.{names[0]}").alias("first"), F.col(f"value.{names[1]}").alias("n")
    )


def _place(docs: DataFrame) -> list[Column]:
    """The locator of each row: its file and its position there."""
    return [docs["_metadata.file_path"].alias("file"), docs["_metadata.row_index"].alias("row")]


def _mismatched(hits: DataFrame, firsts: DataFrame, content: DataFrame) -> DataFrame:
    """The hits whose text differs from the text at the locator their digest retains."""
    own = content.join(hits, ["file", "row"]).select("digest", "file", "row", "doc_id", one_space(F.col("text")).alias("text"))
    retained = content.join(firsts, ["file", "row"]).select("digest", one_space(F.col("text")).alias("first_text"))
    return own.join(retained, "digest").where("text != first_text").drop("first_text")


def deduplicate(
    docs: DataFrame,
    folder: str | None = None,
    archive: DataFrame | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Marks, for every row of ``docs``, the row of its text that stays.

    ``docs`` has columns doc_id and text (others are ignored) and comes
    straight from Parquet files, which give each row its locator. Texts are
    equal if identical after each run of ASCII white space became one space; a
    null text equals an empty one. The row with the smallest doc_id stays, of
    equal doc_ids the first by locator; a null doc_id comes last.

    ``folder`` holds the state. Without it, the call remembers nothing of
    earlier ones. With the folder of an earlier call, ``docs`` is a new
    delivery, compared with all deliveries before it; ``archive`` then reads
    their files, for the comparison of texts.

    Returns file, row, doc_id, digest, keep_id, group_size and kept, one row
    per row of ``docs``; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = folder or work_dir(spark, "exact_dedup", uuid.uuid4().hex)
    delivery = f"{folder}/entries/delivery={uuid.uuid4().hex}"
    docs.select("doc_id", digest(one_space(docs["text"])).alias("digest"), *_place(docs)).write.parquet(delivery)
    entries = spark.read.parquet(delivery)
    state = _retain(spark, f"{folder}/entries", f"{folder}/state")

    own = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    marked = entries.join(state, "digest")
    hits = marked.where("n > 1").where(~own).select("digest", "file", "row", "doc_id")
    firsts = state.where("n > 1").select("digest", "first.file", "first.row")
    content = docs.select("text", *_place(docs))
    if archive is not None:
        content = content.unionAll(archive.select("text", *_place(archive)))
    others = _mismatched(hits, firsts, content).checkpoint()
    result = marked.select(
        "file", "row", "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), own.alias("kept")
    )
    return result if others.isEmpty() else _split_classes(result, others)


def _split_classes(result: DataFrame, others: DataFrame) -> DataFrame:
    """Gives texts that merely share a digest with the retained text classes of their own."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    classes = others.groupBy("digest", "text").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    parted = others.join(classes, ["digest", "text"]).select("file", "row", "first", "n")
    fewer = others.groupBy("digest").agg(F.count(F.lit(1)).alias("parted"))
    own = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    return (
        result.join(parted, ["file", "row"], "left")
        .join(fewer, "digest", "left")
        .select(
            "file",
            "row",
            "doc_id",
            "digest",
            F.when(F.col("first").isNull(), F.col("keep_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
            F.coalesce("n", F.col("group_size") - F.coalesce("parted", F.lit(0))).alias("group_size"),
            F.coalesce(own, "kept").alias("kept"),
        )
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = deduplicate(docs).where("kept").select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    here = (docs["_metadata.file_path"] == kept["_file"]) & (docs["_metadata.row_index"] == kept["_row"])
    return docs.join(kept, here, "left_semi")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Marks the copies among all documents of a folder of tables."""
    marked = deduplicate(load(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
