"""A trie of the turns that conversations have in common from their start.

A node of depth d stands for one distinct sequence of d turns; the conversations
that begin with it are its members. Training on the trie reads a shared prefix
once instead of once per conversation.

Turns stand side by side in positional columns, and one ROLLUP over them groups
all prefixes at once; ``grouping_id`` tells their depth. A conversation longer
than the columns goes on in further rows, keyed by the node that its earlier
turns reach, so one pass covers any length. A second ROLLUP, over the nodes,
sums up subtrees.

Texts are read once and stand for themselves by two 64-bit hashes. A node's key
is the XOR of its turns' hashes, each mixed with its place, so a parent's key
follows from its child's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.joins import spread_join
from saleslake.session import checkpoint_root

LANES = ("a", "b")  # the two halves of a key


def _key(start: Column, block: Column, turns: list[Column], taken: Column) -> Column:
    """The key of the node that the first ``taken`` of ``turns`` reach from the key ``start``."""
    halves = []
    for lane in LANES:
        terms = [F.when(taken > i, F.xxhash64(F.lit(lane), block, F.lit(i), t[lane])).otherwise(0) for i, t in enumerate(turns)]
        halves.append(reduce(Column.bitwiseXOR, terms, start[lane]).alias(lane))
    return F.struct(*halves)


def _rows(turns: DataFrame, width: int) -> DataFrame:
    """One row per conversation and ``width`` turns: start (the block's number and the key of all turns before it), t0, t1, ..., n (turns here) and more (turns follow)."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turn_id = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"), F.length("text").alias("chars"))
    placed = turns.select("conv_id", (F.row_number().over(order) - 1).alias("place"), turn_id.alias("id"))
    slots = F.array_sort(F.collect_list(F.struct("place", "id")))
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / width).cast("int").alias("block")).agg(slots.alias("slots"))
    path = [F.get("slots", F.lit(i))["id"] for i in range(width)]
    blocks = blocks.select("conv_id", "block", F.size("slots").alias("n"), *[t.alias(f"t{i}") for i, t in enumerate(path)])
    zero = F.struct(*[F.lit(0).cast("long").alias(lane) for lane in LANES])
    own = _key(zero, F.col("block"), [F.col(f"t{i}") for i in range(width)], F.col("n"))
    along = Window.partitionBy("conv_id").orderBy("block")
    before = [F.coalesce(F.bit_xor(F.col("own")[lane]).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for lane in LANES]
    start = F.struct("block", *[b.alias(lane) for b, lane in zip(before, LANES)])
    return blocks.withColumn("own", own).select("conv_id", start.alias("start"), *[f"t{i}" for i in range(width)], "n", F.lead("block").over(along).isNotNull().alias("more"))


def _prefixes(rows: DataFrame, width: int, *sums: Column) -> DataFrame:
    """Sums per prefix of the rows' paths: the path, ``taken`` (turns of it in this block), depth, chars (of the last turn), key and parent."""
    path = [F.col(f"t{i}") for i in range(width)]
    grouped = rows.rollup("start", *path).agg(F.grouping_id().alias("level"), *sums)
    # Without a turn in its last place, a group holds conversations that ended before.
    taken = F.when((F.col("level") == (1 << width) - 1) & (F.col("start.block") == 0), 0)
    for i, turn in enumerate(path):
        taken = taken.when((F.col("level") == (1 << (width - i - 1)) - 1) & turn.isNotNull(), i + 1)
    found = grouped.withColumn("taken", taken).where("taken is not null")
    reached = [_key(F.col("start"), F.col("start.block"), path, F.col("taken") - up) for up in (0, 1)]
    chars = F.coalesce(F.get(F.array(*[t["chars"] for t in path]), F.col("taken") - 1), F.lit(0))
    depth = (F.col("start.block") * width + F.col("taken")).cast("long")
    return found.withColumns({"depth": depth, "chars": chars, "key": reached[0], "parent": F.when(depth > 0, reached[1])})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of a batch: its key, its first id and all its ids, comma-joined."""
    for batch in batches:
        pieces: dict[tuple[int, int], list[int]] = {}
        for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            pieces.setdefault((a, b), []).append(conv_id)
        found = [(a, b, ids[0], ",".join(map(str, ids))) for (a, b), ids in pieces.items()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of each node, from pieces sorted by node and first id."""
    node, digest, found = None, hashlib.sha256(), []
    for batch in batches:
        for a, b, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node == (a, b):
                ids = "," + ids
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b", "ends_sha256"])
            found = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _ends(rows: DataFrame, width: int) -> DataFrame:
    """(key, ends_sha256) of each node at which a conversation ends.

    Ids are joined into pieces before they meet, so the task that hashes a node
    where a third of all conversations end reads few rows.
    """
    key = _key(F.col("start"), F.col("start.block"), [F.col(f"t{i}") for i in range(width)], F.col("n"))
    order = ["a", "b", "conv_id"]
    ends = rows.where("not more").select(key.alias("key"), "conv_id").select("key.*", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = ends.mapInArrow(_joined_ids, "a long, b long, first long, ids string").repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return pieces.mapInArrow(_hashed_ids, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def _later_sums(rows: DataFrame, nodes: DataFrame, path: list[str]) -> DataFrame:
    """What the nodes of later blocks add to their ancestors in earlier ones.

    It travels with the smallest member of each node, which passes all its
    ancestors: one row per conversation and block, in the shape of ``nodes``.
    """
    sums = ["leaf", "saved"]
    added = nodes.where("start.block > 0").groupBy("conv_id", "start.block").agg(*[F.sum(c).alias(c) for c in sums])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    long_ones = rows.where("more or start.block > 0").withColumn("block", F.col("start.block"))
    passing = long_ones.join(added, ["conv_id", "block"], "left").select("start", *path, *[F.sum(c).over(later).alias(c) for c in sums])
    return passing.where("leaf is not null").withColumns({"conv_id": F.lit(None).cast("long"), "n_convs": F.lit(0).cast("long")})


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of any conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are ordered by ``turn``, null first, then by role and
    text; repeated rows are turns of their own. Null roles and texts count as
    empty. Rows without conv_id are ignored. ``conversations`` (column conv_id)
    names conversations that may have no turn; they are members of the root.
    Without any conversation the result is empty.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's
    conv_id, null for the root), n_convs (members), n_children, n_leaves
    (childless nodes in the subtree, the node included), saved_tokens (summed
    over the subtree: code points of a node's last text for each member but
    one) and ends_sha256 (of the comma-joined ids of the members that end here).

    The turns of one conversation are sorted in one task, as hashes only.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    named = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    path = [f"t{i}" for i in range(width)]
    rows = _rows(named, width)
    if conversations is not None:
        turnless = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(named, "conv_id", "left_anti")
        start = F.struct(F.lit(0).alias("block"), *[F.lit(0).cast("long").alias(lane) for lane in LANES])
        none = [F.lit(None).cast(rows.schema[t].dataType).alias(t) for t in path]
        rows = rows.unionByName(turnless.select("conv_id", start.alias("start"), *none, F.lit(0).alias("n"), F.lit(False).alias("more")))
    rows = rows.checkpoint()

    reach = F.max(F.col("n") + F.col("more").cast("int"))
    nodes = _prefixes(rows, width, F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), reach.alias("reach"))
    leaf, saved = (F.col("reach") == F.col("taken")).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    nodes = nodes.select("start", *path, "conv_id", "n_convs", leaf.alias("leaf"), saved.alias("saved")).checkpoint()
    # A node has the most members of its subtree, and the smallest of them.
    tree = _prefixes(
        nodes.unionByName(_later_sums(rows, nodes, path)),
        width,
        F.min("conv_id").alias("conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    tree = tree.select("key", "parent", "conv_id", "depth", "n_convs", "n_leaves", "saved_tokens").checkpoint()

    families = tree.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    many = tree.count() // int(spark.conf.get("spark.sql.shuffle.partitions"))
    parents = tree.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = spread_join(tree, parents, "parent", "left", families.where(F.col("n_children") > many))
    whole = placed.join(families.withColumnRenamed("parent", "key"), "key", "left").join(_ends(rows, width), "key", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
