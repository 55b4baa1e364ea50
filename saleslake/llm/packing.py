"""Packing tokenised documents into training sequences by their length histogram.

Documents are tokenised once and cut into pieces no longer than a sequence.
Packing then needs only the histogram of piece lengths, which has at most as
many rows as a sequence has tokens: lengths are placed longest first, each into
the shortest pack so far, and a pack stands for all sequences of its pattern,
with a count. The finished patterns are joined back to the pieces by the rank
of each piece among those of its length.

Ranks come from small hash buckets within each length, so a length that a
third of all pieces share is ranked in many tasks.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.plans.tables import load
from saleslake.session import ship_package, work_dir

# How byte-level vocabularies of this kind split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids array<int>"
RANK_BUCKETS = 256


@lru_cache(maxsize=1)
def byte_encoder(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE definition in the tokenizers library's JSON format."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    added = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and all others as characters from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The ids of each text, as the definition file ``tokenizer`` has them, and ``end_id``, cut into pieces of ``size`` ids and a rest.

    Returns doc_id, start, length, doc_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers) and ids.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition.value)
        for b in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), len(ids), crc32(piece.tobytes()), piece))
                    held += len(piece)
                    if held >= 1 << 20:
                        yield _piece_batch(rows)
                        rows, held = [], 0
            if rows:
                yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    longs = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
    ends = np.cumsum([0, *(r[2] for r in rows)], dtype=np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([r[5] for r in rows]).view(np.int32)))
    return pa.RecordBatch.from_arrays([*longs, ids], ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])


def pack_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (number of sequences, pieces of each length), from the number of pieces of each length.

    Places lengths longest first into the pack with the most room. A pack
    whose pattern is needed less often than it exists is divided in two.
    """
    packs: list[tuple[int, int, int, dict[int, int]]] = []  # least (filled) first: filled, order, count, lengths
    order = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            order += 1
            if not packs or packs[0][0] + length > size:
                heapq.heappush(packs, (length, order, left, {length: 1}))
                break
            filled, old, count, lengths = heapq.heappop(packs)
            used = min(left, count)
            if count > used:
                heapq.heappush(packs, (filled, old, count - used, lengths))
            heapq.heappush(packs, (filled + length, order, used, lengths | {length: lengths.get(length, 0) + 1}))
            left -= used
    return [(count, lengths) for _, _, count, lengths in sorted(packs, key=lambda p: p[:2])]


def _slots(patterns: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, sequences, offset), by rank."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for count, lengths in patterns:
        offset = 0
        for length, times in lengths.items():
            slots.setdefault(length, []).append((taken.get(length, 0), first, count, offset))
            taken[length] = taken.get(length, 0) + count * times
            offset += length * times
        first += count
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def _ranked(pieces: DataFrame) -> DataFrame:
    """(piece, length, rank), where ranks count the pieces of each length from 0."""
    bucket = F.pmod(F.xxhash64("piece"), F.lit(RANK_BUCKETS)).alias("bucket")
    dealt = pieces.select("piece", "length", bucket)
    counts = dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("piece")) - 1
    return dealt.withColumn("place", place).join(starts, ["length", "bucket"]).select("piece", "length", (F.col("before") + F.col("place")).alias("rank"))


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """(piece, sequence_id, offset) of each row of ``pieces`` (columns piece, a unique long, and length, 1 to ``size``).

    Each sequence is filled from offset 0 without gaps and holds at most
    ``size`` ids. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # size rows at most
    slots = spark.sparkContext.broadcast(_slots(pack_patterns(histogram, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, ranks = b.column(1).to_numpy(), b.column(2).to_numpy()
            out = np.empty((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                rows = slots.value[int(length)]
                slot = rows[np.searchsorted(rows[:, 0], ranks[at], "right") - 1]
                nth = ranks[at] - slot[:, 0]
                out[0, at] = slot[:, 1] + nth % slot[:, 2]
                out[1, at] = slot[:, 3] + nth // slot[:, 2] * length
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out[0]), pa.array(out[1])], ["piece", "sequence_id", "offset"])

    return _ranked(pieces).mapInArrow(run, "piece long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Tokenises and packs all rows of ``docs`` (columns doc_id and text; others are ignored).

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens, ids_crc32, ids, sequence_id and offset (its place
    there). A null text equals an empty one and consists of ``end_id`` alone.
    The pieces are stored in the session's shared folder, so tokenising is
    never repeated.
    """
    folder = work_dir(docs.sparkSession, "packing", uuid.uuid4().hex)
    token_pieces(docs, tokenizer, end_id, size).withColumn("piece", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    return pieces.join(pack(pieces, size), "piece").drop("piece")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of at most 2,048 tokens."""
    packed = packed_documents(load(spark, root, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
