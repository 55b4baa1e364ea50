"""Previous and next rows within ordered groups, without gathering a group into one task.

``lag``/``lead`` over ``Window.partitionBy(keys)`` sends every row of a key to
one task. ``with_neighbours`` instead range-partitions on (keys, order) and
sorts inside the partitions, so a large group is spread over many
partitions. A vectorised pass over each sorted partition takes the
neighbours found inside the partition; only the first and last row of a
partition can have a neighbour in another partition, so those fixes come
from a table of at most two rows per partition, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from saleslake.operators.ranking import range_partitioned
from saleslake.session import checkpoint_root, ship_package

_GROUP = "_nb_group"
_PID = "_nb_pid"
_POS = "_nb_pos"
_LAST = "_nb_last_in_partition"


def _local_neighbours(columns: Sequence[str], out_columns: Sequence[str]):
    prev_names = [f"prev_{c}" for c in columns]
    next_names = [f"next_{c}" for c in columns]

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        offset = 0
        pending = None  # the last row seen, held back until its successor is known

        def finish(pdf: pd.DataFrame, successor: pd.DataFrame | None, start: int) -> pd.DataFrame:
            n = len(pdf)
            g = pdf[_GROUP].to_numpy(dtype=object)
            nxt_g = np.empty(n, dtype=object)
            nxt_g[:-1] = g[1:]
            nxt_g[-1] = successor[_GROUP].iloc[0] if successor is not None else None
            has_next = nxt_g == g
            if successor is None:
                has_next[-1] = False
            out = pdf.copy()
            for c, name in zip(columns, next_names):
                vals = pdf[c].to_numpy(dtype=object)
                nv = np.empty(n, dtype=object)
                nv[:-1] = vals[1:]
                nv[-1] = successor[c].iloc[0] if successor is not None else None
                out[name] = np.where(has_next, nv, None)
            out["has_next"] = has_next
            out[_PID] = np.int32(pid)
            out[_POS] = np.arange(start, start + n, dtype=np.int64)
            out[_LAST] = False
            if successor is None:
                out.loc[out.index[-1], _LAST] = True
            return out[list(out_columns)]

        prev_row = None
        carried = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            g = pdf[_GROUP].to_numpy(dtype=object)
            prv_g = np.empty(len(pdf), dtype=object)
            prv_g[1:] = g[:-1]
            prv_g[0] = prev_row[_GROUP] if prev_row is not None else None
            has_prev = prv_g == g
            if prev_row is None:
                has_prev[0] = False
            for c, name in zip(columns, prev_names):
                vals = pdf[c].to_numpy(dtype=object)
                pv = np.empty(len(pdf), dtype=object)
                pv[1:] = vals[:-1]
                pv[0] = prev_row[c] if prev_row is not None else None
                pdf[name] = np.where(has_prev, pv, None)
            pdf["has_prev"] = has_prev
            prev_row = pdf.iloc[-1]
            if carried is not None:
                pending_df, start = carried
                yield finish(pending_df, pdf.iloc[[0]], start)
            body, last = pdf.iloc[:-1], pdf.iloc[[-1]]
            if len(body):
                yield finish(body, last, offset)
                offset += len(body)
            carried = (last.reset_index(drop=True), offset)
            offset += 1
        if carried is not None:
            pending_df, start = carried
            yield finish(pending_df, None, start)

    return run


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Adds prev_<c>/next_<c> (values of the neighbouring rows of the same group in ``order``), has_prev and has_next.

    ``order`` must make rows of a group distinct (ties have no defined
    neighbour order). NULL keys form a group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    keyed = df.withColumn(_GROUP, F.to_json(F.struct(*[F.col(k) for k in keys])))
    fields = {f.name: f for f in keyed.schema.fields}
    out_schema = StructType(
        list(keyed.schema.fields)
        + [StructField(f"prev_{c}", fields[c].dataType) for c in columns]
        + [StructField("has_prev", BooleanType(), False)]
        + [StructField(f"next_{c}", fields[c].dataType) for c in columns]
        + [
            StructField("has_next", BooleanType(), False),
            StructField(_PID, IntegerType(), False),
            StructField(_POS, LongType(), False),
            StructField(_LAST, BooleanType(), False),
        ]
    )
    local = (
        range_partitioned(keyed, sort, partitions)
        .sortWithinPartitions(*sort)
        .mapInPandas(_local_neighbours(list(columns), [f.name for f in out_schema.fields]), out_schema)
        .checkpoint(eager=True)
    )
    firsts = local.where(F.col(_POS) == 0).select(_PID, _GROUP, *columns)
    lasts = local.where(F.col(_LAST)).select(_PID, _GROUP, *columns)
    struct_cols = F.struct(F.col(_GROUP).alias("g"), *[F.col(c).alias(c) for c in columns])
    # Boundary rows only (at most two per partition): the last row of the nearest earlier partition, the first of the next.
    lasts_t = lasts.select(_PID, struct_cols.alias("s"), F.lit(1).alias("_kind"))
    firsts_t = firsts.select(_PID, struct_cols.alias("s"), F.lit(0).alias("_kind"))
    edges = lasts_t.unionByName(firsts_t)
    prev_fix = (
        edges.withColumn("_cand", F.last(F.when(F.col("_kind") == 1, F.col("s")), ignorenulls=True).over(Window.orderBy(_PID, "_kind").rowsBetween(Window.unboundedPreceding, -1)))
        .where((F.col("_kind") == 0) & F.col("_cand").isNotNull() & (F.col("_cand.g") == F.col("s.g")))
        .select(_PID, F.lit(0).cast("long").alias(_POS), *[F.col(f"_cand.{c}").alias(f"_fix_prev_{c}") for c in columns])
    )
    next_fix = (
        edges.withColumn("_cand", F.first(F.when(F.col("_kind") == 0, F.col("s")), ignorenulls=True).over(Window.orderBy(_PID, "_kind").rowsBetween(1, Window.unboundedFollowing)))
        .where((F.col("_kind") == 1) & F.col("_cand").isNotNull() & (F.col("_cand.g") == F.col("s.g")))
        .select(_PID, F.lit(True).alias(_LAST), *[F.col(f"_cand.{c}").alias(f"_fix_next_{c}") for c in columns])
    )
    fixed = local.join(F.broadcast(prev_fix.withColumn("_pf", F.lit(True))), [_PID, _POS], "left").join(
        F.broadcast(next_fix.withColumn("_nf", F.lit(True))), [_PID, _LAST], "left"
    )
    out = fixed.withColumns(
        {
            **{f"prev_{c}": F.when(F.col("_pf"), F.col(f"_fix_prev_{c}")).otherwise(F.col(f"prev_{c}")) for c in columns},
            **{f"next_{c}": F.when(F.col("_nf"), F.col(f"_fix_next_{c}")).otherwise(F.col(f"next_{c}")) for c in columns},
            "has_prev": F.col("has_prev") | F.coalesce(F.col("_pf"), F.lit(False)),
            "has_next": F.col("has_next") | F.coalesce(F.col("_nf"), F.lit(False)),
        }
    )
    keep = [c for c in df.columns] + [f"prev_{c}" for c in columns] + ["has_prev"] + [f"next_{c}" for c in columns] + ["has_next"]
    return out.select(*keep)
