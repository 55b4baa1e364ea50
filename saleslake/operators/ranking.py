"""Ranking within groups.

``rank_within`` computes SQL ``rank()`` (ties share a rank and leave a gap)
without sending a whole group to one task. A plain
``rank().over(Window.partitionBy(keys))`` puts every row of a group into one
task, and a group (a big country, the unknown-country bucket) can hold a large
share of all rows. Instead:

1. range-partition on (keys, measure descending) into ``n`` partitions (as
   many as adaptive execution sizes, or a given count) and sort
   inside them. Range partitioning sends equal sort keys to the same
   partition, so a tie block never straddles two partitions, while one large
   group is spread over many partitions;
2. a vectorised pass over each sorted partition (Arrow batches, constant
   state) gives every row its rank among the rows of its group *in that
   partition*;
3. the locally ranked rows are checkpointed to the shared checkpoint folder,
   so every later reader sees the same partition assignment (two
   independently planned range shuffles could sample different bounds);
4. per (partition, group) row counts form a table of at most
   ``n + groups`` rows; the offset of a group in a partition is the number of
   its rows in earlier partitions. Only a group that continues from an
   earlier partition has a non-zero offset, and each of the ``n - 1``
   partition boundaries is crossed by at most one group, so the non-zero
   offsets are at most ``n - 1`` rows: a proven bound, safe to broadcast.

``top_k`` is different: a filter ``rank <= k`` over a window lets Catalyst
insert a partial ``WindowGroupLimit`` below the shuffle, so each map task
forwards at most its own top k (plus ties) per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from saleslake.session import checkpoint_root, ship_package

_GROUP = "_rank_group"
_VALUE = "_rank_value"
_PID = "_rank_pid"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def range_partitioned(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    """Range-partitions on ``order``: into ``partitions`` exactly, or as adaptive execution sizes it.

    Without a count, adaptive execution may coalesce neighbouring ranges,
    which keeps every partition a contiguous range of the order.
    """
    if partitions is not None:
        return df.repartitionByRange(max(1, int(partitions)), *order)
    return df.repartitionByRange(*order)


def _local_rank(batches):
    """Rank of each row among earlier rows of its group in this sorted partition."""
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    started = False
    prev_group = prev_value = None
    pos = 0  # 1-based position of the last row within its group
    rank = 0  # rank of the last row
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        g = pdf[_GROUP].to_numpy(dtype=object)
        v = pdf[_VALUE].to_numpy(dtype=object)
        g_prev = np.empty(n, dtype=object)
        v_prev = np.empty(n, dtype=object)
        g_prev[0], v_prev[0] = prev_group, prev_value
        g_prev[1:], v_prev[1:] = g[:-1], v[:-1]
        new_group = g_prev != g
        new_tie = new_group | (v_prev != v)
        if not started:
            new_group[0] = new_tie[0] = True
            started = True
        idx = np.arange(n)
        group_start = np.maximum.accumulate(np.where(new_group, idx, -1))
        positions = np.where(group_start >= 0, idx - group_start + 1, pos + idx + 1)
        tie_start = np.maximum.accumulate(np.where(new_tie, idx, -1))
        ranks = np.where(tie_start >= 0, positions[np.clip(tie_start, 0, None)], rank)
        prev_group, prev_value = g[-1], v[-1]
        pos, rank = int(positions[-1]), int(ranks[-1])
        out = pdf.drop(columns=[_VALUE])
        out[_PID] = np.int32(pid)
        out[_LOCAL] = ranks.astype(np.int64)
        yield out


def rank_within(df: DataFrame, keys: Sequence[str], measure: str, alias: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``alias`` = 1 + number of rows in the same group with a strictly greater ``measure``.

    NULL keys form a group; a NULL measure ranks after every value. The
    measure is compared exactly (decimals stay decimals). See the module
    docstring for how the work is spread.
    """
    spark = df.sparkSession
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(measure).desc_nulls_last()]
    keyed = df.withColumns(
        {
            _GROUP: F.to_json(F.struct(*[F.col(k) for k in keys])),
            _VALUE: F.col(measure).cast("string"),
        }
    )
    ranged = range_partitioned(keyed, order, partitions)

    local_schema = StructType(
        list(df.schema.fields)
        + [
            StructField(_GROUP, StringType(), True),
            StructField(_PID, IntegerType(), False),
            StructField(_LOCAL, LongType(), False),
        ]
    )
    checkpoint_root(spark)
    ship_package(spark)
    local = ranged.sortWithinPartitions(*order).mapInPandas(_local_rank, local_schema).checkpoint(eager=True)

    counts = local.groupBy(_PID, _GROUP).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(_GROUP).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn(_OFFSET, F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .where(F.col(_OFFSET) > 0)
        .select(_PID, _GROUP, _OFFSET)
    )
    ranked = local.join(F.broadcast(offsets), [_PID, _GROUP], "left")
    return ranked.withColumn(alias, (F.col(_LOCAL) + F.coalesce(F.col(_OFFSET), F.lit(0))).cast("int")).drop(
        _PID, _GROUP, _LOCAL, _OFFSET
    )


def top_k(df: DataFrame, keys: Sequence[str], measure: str, k: int, alias: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``; ties at the cut are kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(alias, F.rank().over(w)).where(F.col(alias) <= k)


def keep_top(ranked: DataFrame, k: int = 5, rank_column: str = "rank") -> DataFrame:
    """Filters an already ranked table to ``rank <= k`` (ties at the cut kept)."""
    return ranked.where(F.col(rank_column) <= k)


__all__ = ["keep_top", "rank_within", "top_k"]
