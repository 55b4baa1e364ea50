"""Joins with lookup tables that keep their pace when a few keys hold much of the table.

A shuffle join sends all rows of a key to one task, and adaptive execution can
divide such a task only if neither side was aggregated before the join. Here
the frequent keys are known beforehand: they come from a summary of bounded
size. Their rows are dealt over all tasks by a second join key, and the few
matching rows of the other side are repeated for each part. Rows without a key
are dealt out likewise; they match nothing.

No join forces a broadcast of a lookup table: dimensions grow with the data,
so Spark broadcasts one only if its measured size is under
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_KEYS = 10_000  # keys that the summary counts at a time
DEALS = 16  # parts of a frequent key for each task, so that tasks get about as many

_DEAL = "_deal"
_FREQUENT = "_frequent"


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """The keys that hold more rows than an average task of a shuffle: one column, fewer rows than such tasks.

    One pass over the key column, with a sketch of bounded size per task. Keys
    near that share may be missed or included.
    """
    tasks = _tasks(df)
    most = min(tasks, SUMMARY_KEYS // 10)
    summary = df.agg(F.expr(f"approx_top_k(`{key}`, {most}, {SUMMARY_KEYS})").alias("top"), F.count(F.lit(1)).alias("rows"))
    return summary.select(F.explode("top").alias("top"), "rows").where(F.col("top.count") * tasks > F.col("rows")).select(F.col("top.item").alias(key))


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", frequent: DataFrame | None = None) -> DataFrame:
    """Joins on the shared column ``key`` so that no task gets all left rows of a frequent key.

    ``how`` is 'left' or 'inner'. A null key matches nothing. ``frequent``
    holds the frequent keys, each once, and must be small; without it they are
    looked up in ``left``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a {how} join would repeat unmatched rows")
    tasks = _tasks(left)
    deals = DEALS * tasks
    marks = F.broadcast((frequent_keys(left, key) if frequent is None else frequent).select(key, F.lit(True).alias(_FREQUENT)))
    dealt = F.when(F.col(_FREQUENT) | F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(deals)).cast("int")).otherwise(0)
    copies = F.when(F.col(_FREQUENT), F.sequence(F.lit(0), F.lit(deals - 1))).otherwise(F.array(F.lit(0)))
    a = left.join(marks, key, "left").withColumn(_DEAL, dealt).drop(_FREQUENT)
    b = right.join(marks, key, "left").withColumn(_DEAL, F.explode(copies)).drop(_FREQUENT)
    return a.join(b, [key, _DEAL], how).drop(_DEAL)


def enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chains left joins on shared key names; each dimension must be unique on its key.

    The keys are columns of ``fact``. A null key matches nothing. Because every
    dimension has one row per key, every fact row survives exactly once.
    """
    out = fact
    for dim, key in lookups:
        out = spread_join(out, dim, key, frequent=frequent_keys(fact, key))
    return out
