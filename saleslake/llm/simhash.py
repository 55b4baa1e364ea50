"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Each text gets a 64-bit fingerprint: the majority vote, bit by bit, of the
hashes of its word shingles. Two fingerprints that differ in at most ``radius``
bits agree in at least two of ``radius + 2`` bit blocks, so every pair of
blocks with its bits names a shard, and each link lies within a shard.

Each shard builds a BK-tree: a child hangs below its parent under their integer
Hamming distance, and a search at distance d from a node follows only the edges
from d - radius to d + radius. Trees and searches meet in a task by a shuffle;
nothing passes through the driver. A shard with more than ``cell`` fingerprints
is dealt into several trees, and each is searched by all fingerprints of its
shard, so a task holds two cells at most. A shard emits links that connect what
it found, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from saleslake.llm.unions import joined
from saleslake.operators.components import connected_components
from saleslake.operators.joins import spread_join
from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, ship_package

BITS = 64
# Shingles voted on at a time, and fingerprints that search a tree at a time: both bound a task's memory.
VOTE_BLOCK = 1 << 16
SEARCH_BLOCK = 256


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of the text's word shingles (A-Z lower-cased, split at ASCII white space); 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - width + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), VOTE_BLOCK):
        block = hashes[at : at + VOTE_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """The rows of ``docs`` with the fingerprint, as a signed long, in place of the text."""
    ship_package(docs.sparkSession)
    others = docs.drop("text")
    names = [*others.columns, "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in b.column(len(names) - 1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found)], names)

    return docs.select(*others.columns, "text").mapInArrow(run, StructType([*others.schema, StructField("fingerprint", LongType())]))


class BKTree:
    """A BK-tree over distinct fingerprints; searches run for many fingerprints at once."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        children: list[dict[int, int]] = [{} for _ in prints]
        values = prints.tolist()
        edges = []
        for i in range(1, len(values)):
            at = 0
            while True:
                distance = (values[i] ^ values[at]).bit_count()
                child = children[at].setdefault(distance, i)
                if child == i:
                    edges.append((at * (BITS + 1) + distance, i))
                    break
                at = child
        edges.sort()
        self.keys = np.array([k for k, _ in edges], np.int64)
        self.children = np.array([c for _, c in edges], np.int64)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in queries, in the tree) of all pairs that differ in at most ``radius`` bits."""
        who, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        while len(who):
            distance = np.bitwise_count(queries[who] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            found.append((who[hit], node[hit]))
            low = np.searchsorted(self.keys, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            n = high - low
            edge = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            who, node = np.repeat(who, n), self.children[edge]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _cell_links(tree: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the radius: in the tree, or between the tree and others."""
    own = len(others) == 0
    everyone = tree if own else np.concatenate([tree, others])
    queries, offset = (tree, 0) if own else (others, len(tree))
    bk, root = BKTree(tree), np.arange(len(everyone))
    for at in range(0, len(queries), SEARCH_BLOCK):
        q, node = bk.search(queries[at : at + SEARCH_BLOCK], radius)
        root = joined(root, q + at + offset, node)
    linked = np.flatnonzero(root != np.arange(len(everyone)))
    return everyone[linked], everyone[root[linked]]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(searching, fingerprint) arrays of each cell, from rows sorted by cell."""
    held: list[tuple[np.ndarray, ...]] = []
    for b in batches:
        cell, searching, prints = (np.asarray(b.column(i).to_numpy(zero_copy_only=False)) for i in range(3))
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else []
        for s, e in zip(starts, [*starts[1:], len(cell)]):
            if held and held[0][0][0] != cell[s]:
                yield np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
                held = []
            held.append((cell[s:e], searching[s:e], prints[s:e]))
    if held:
        yield np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])


def _shard_keys(value: Column, radius: int) -> Column:
    """One key per pair of bit blocks: the pair's number and the fingerprint's bits there."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, (a, b) in enumerate(combinations(blocks, 2)):
        mask = int(np.uint64(a | b).view(np.int64))
        keys.append(F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int, cell: int = 2048) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints differing in at most ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``. The links span the
    same components as all pairs within the radius would.
    """
    ship_package(prints.sparkSession)
    keyed = prints.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius)).alias("shard"))
    shared = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / cell).cast("int")
    own = F.pmod(F.xxhash64(F.lit("tree"), "fingerprint"), F.col("trees")).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("trees") - 1),
        lambda other: F.struct(
            F.xxhash64("shard", F.least(other, F.col("own")), F.greatest(other, F.col("own"))).alias("cell"),
            (other < F.col("own")).alias("searching"),
        ),
    )
    dealt = (
        keyed.join(shared, "shard")
        .withColumn("trees", trees)
        .withColumn("own", own)
        .select("fingerprint", F.explode(met).alias("m"))
        .select("m.cell", "m.searching", "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for searching, values in _cells(batches):
            values = values.view(np.uint64)
            searching = searching.astype(bool)
            if len(values) - searching.sum() == 0:
                continue
            a, b = _cell_links(values[~searching], values[searching], radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "src long, dst long")


def _firsts(marked: DataFrame, place: Column, radius: int) -> DataFrame:
    """(fingerprint, first) of each fingerprint in ``marked``: the least ``place`` of all rows in its component."""
    distinct = marked.groupBy("fingerprint").agg(F.min(place).alias("least")).checkpoint()
    nodes = connected_components(near_links(distinct, radius))
    rooted = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return rooted.select("fingerprint", "root").join(named, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row of ``docs`` (columns doc_id and text; others are ignored).

    component_id is the smallest doc_id reachable over fingerprints that
    differ in at most ``radius`` bits. Texts without words (null, empty, only
    white space) have fingerprint zero and link like any other; fewer words
    than ``width`` form one shingle. Rows with a null doc_id belong to a
    component but never name it, unless it has no other. An empty table gives
    no rows.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), width).checkpoint()
    firsts = _firsts(marked, F.col("doc_id"), radius)
    return spread_join(marked, firsts, "fingerprint", "inner").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def one_per_group(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns.

    ``docs`` comes straight from Parquet files, which tell its rows apart by
    file and position even if a doc_id repeats or is null. The row with the
    smallest doc_id stays, of equal doc_ids the first by file and position; a
    null doc_id comes last.
    """
    checkpoint_root(docs.sparkSession)
    file, row = docs["_metadata.file_path"], docs["_metadata.row_index"]
    marked = with_fingerprints(docs.select("doc_id", "text", file.alias("file"), row.alias("row")), width).checkpoint()
    firsts = _firsts(marked, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"), radius)
    surplus = (F.col("file") != F.col("first.file")) | (F.col("row") != F.col("first.row"))
    dropped = spread_join(marked, firsts, "fingerprint", "inner").where(surplus).select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    return docs.join(dropped, (file == dropped["_file"]) & (row == dropped["_row"]), "left_anti")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents: 3-word shingles, 3 bits."""
    found = near_duplicates(load(spark, root, "documents"), width=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
