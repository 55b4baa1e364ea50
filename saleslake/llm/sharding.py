"""Sharding a corpus into parts of near equal size with sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie together. A sample
of these keys, drawn by size, gives quantile boundaries of many more ranges
than shards. Sizes are then measured exactly and overfull ranges subdivided: by
text, so equal texts stay together, and only a text whose copies would overfill
a shard (a third of all rows may share it) by row. The resulting cells go to the
shards, the largest first, always to the emptiest one.

Only built-in functions run. Text is read once; the sample, the boundaries and
the measured cells, which the driver places, have a number set by that of the
shards, not by the data.
"""

from __future__ import annotations

import heapq
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, work_dir

RANGES_PER_SHARD = 128
DRAWS_PER_RANGE = 8
CELL = ["range", "own", "part"]
ROW_OVERHEAD = 16  # bytes a row takes besides its text


def _range_of(key: Column, boundaries: list[int]) -> Column:
    """The number of boundaries at or below the key, by binary search."""
    if not boundaries:
        return F.lit(0)
    bounds = F.lit(boundaries).cast("array<long>")
    steps = F.lit([1 << i for i in reversed(range(len(boundaries).bit_length()))]).cast("array<int>")

    def step(at: Column, size: Column) -> Column:
        inside = at + size <= len(boundaries)
        return F.when(inside & (F.get(bounds, at + size - 1) <= key), at + size).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def _boundaries(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of keys drawn in proportion to the rows' sizes; about DRAWS_PER_RANGE draws per range."""
    place = F.pmod(F.xxhash64(F.lit("draw"), "row"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    draws = F.floor(F.col("size") * (ranges * DRAWS_PER_RANGE / total) + place).cast("int")
    sample = rows.withColumn("draws", draws).where("draws > 0").select("key", F.explode(F.sequence(F.lit(1), "draws")))
    found = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return sorted(set(found or []))


def _homes(cells: list[Row], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Each cell with its shard and first slot: the largest goes first, always to the shard with the fewest bytes."""
    filled = [(0, s, 0) for s in range(shards)]
    found = []
    for c in sorted(cells, key=lambda c: (-c.bytes, c[:3])):
        size, home, rows = filled[0]
        found.append((*c[:3], home, rows))
        heapq.heapreplace(filled, (size + c.bytes, home, rows + c.n))
    return found


def shard(docs: DataFrame, shards: int) -> DataFrame:
    """Puts every row of ``docs`` (columns doc_id and text; others are ignored) into shards 0 to ``shards`` - 1.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard
    and slot, the row's place in its shard, from 0 without gaps. Sizes of
    shards lie within a hundredth or the largest group of the mean. Equal texts
    stay together unless they exceed the mean size of a shard. A null text equals
    an empty one; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    folder = work_dir(docs.sparkSession, "sharding", uuid.uuid4().hex)
    rows.withColumn("range", _range_of(F.col("key"), _boundaries(rows, total, ranges))).write.parquet(folder)
    ranged = docs.sparkSession.read.parquet(folder)

    fair, most = total / ranges, total / shards
    # The broadcast tables have at most 2 * ranges rows each, whatever the data.
    hot = ranged.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair)
    hot = hot.select("key", F.when(F.col("bytes") > most, F.ceil(F.col("bytes") / fair)).otherwise(1).alias("hot_parts"))
    marked = ranged.join(F.broadcast(hot), "key", "left").withColumn("own", F.when(F.col("hot_parts").isNull(), 0).otherwise(F.col("key")))
    rest = marked.where("hot_parts is null").groupBy("range").agg(F.sum("size").alias("bytes"))
    parts = rest.select("range", F.when(F.col("bytes") > 2 * fair, F.ceil(F.col("bytes") / fair)).otherwise(1).alias("parts"))
    by_row, by_text = F.pmod(F.xxhash64("row"), "hot_parts"), F.pmod(F.xxhash64("key"), "parts")
    divided = marked.join(F.broadcast(parts), "range", "left").withColumn("part", F.coalesce(by_row, by_text).cast("long"))
    cells = divided.groupBy(CELL).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    homes = docs.sparkSession.createDataFrame(_homes(cells, shards), "range int, own long, part long, shard int, first long")

    within = F.row_number().over(Window.partitionBy(CELL).orderBy("key", "row")) - 1
    return (
        divided.withColumn("within", within)
        .join(F.broadcast(homes), CELL)
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
    )


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents into 40 shards of near equal bytes."""
    dealt = shard(load(spark, root, "documents"), 40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
