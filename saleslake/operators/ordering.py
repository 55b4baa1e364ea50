"""Sorting, paging and previews with PostgreSQL's NULL order.

PostgreSQL sorts NULL after every value ascending and before every value
descending; Spark's default is the opposite for ascending, so every key here
spells its NULL order out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.session import checkpoint_root


def sort_key(column: str, descending: bool = False) -> Column:
    """One sort key with PostgreSQL NULL placement."""
    c = F.col(column)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def sort_keys(keys: Sequence[str | tuple[str, bool]]) -> list[Column]:
    """Sort keys from names (ascending) or (name, descending) pairs."""
    out = []
    for k in keys:
        name, desc = (k, False) if isinstance(k, str) else k
        out.append(sort_key(name, desc))
    return out


def paginate(df: DataFrame, order: Sequence[str | tuple[str, bool]], page: int = 1, size: int = 10, position: str = "position") -> DataFrame:
    """Rows (page - 1) * size + 1 .. page * size of ``order``, with a 1-based position.

    ``order`` must be a total order (end it with a unique key) so pages are
    stable, disjoint and together cover the table. Spark plans the sort with
    offset and limit as a top-N per partition (``TakeOrderedAndProject``),
    which keeps only ``page * size`` rows per task; the position is numbered
    over that bounded page alone.
    """
    if page < 1:
        raise ValueError("page must be >= 1")
    if size < 0:
        raise ValueError("size must be >= 0")
    keys = sort_keys(order)
    start = (page - 1) * size
    window = df.orderBy(*keys).offset(start).limit(size) if start else df.orderBy(*keys).limit(size)
    numbered = window.withColumn(position, F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return numbered.select(position, *df.columns)


def number_rows(df: DataFrame, order: Sequence[str | tuple[str, bool]], position: str = "position") -> DataFrame:
    """All rows with their place in ``order``, from 1, without one task sorting them all.

    Rows are range-partitioned and sorted within partitions; a partition's
    first place follows from the sizes of those before it, one number each.
    ``order`` must be a total order.
    """
    checkpoint_root(df.sparkSession)
    keys = sort_keys(order)
    # The generated id holds the partition above its 33rd bit and the row's place in the partition below.
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_partition", F.shiftright("_id", 33))
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("_partition").agg(F.count(F.lit(1)).alias("_rows")).select("_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = placed.join(F.broadcast(firsts), "_partition")
    return numbered.select((F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1).alias(position), *df.columns)


def sum_above(df: DataFrame, measure: str, amount: Column, alias: str) -> DataFrame:
    """Adds ``alias``: the sum of ``amount`` over all rows with a strictly greater ``measure``, 0 for the greatest.

    Amounts must not be negative. Rows are range-partitioned by the measure,
    which keeps equal ones together; what lies above a partition follows from
    the sums of those before it, one number each.
    """
    checkpoint_root(df.sparkSession)
    placed = df.withColumn("_amount", amount).repartitionByRange(F.desc(measure)).withColumn("_partition", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_partition").agg(F.sum("_amount").alias("_sum")).select("_partition", F.sum("_sum").over(before).alias("_before"))
    rows_above = Window.partitionBy("_partition").orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_above", F.coalesce(F.sum("_amount").over(rows_above), F.lit(0)))
    # The first of equal rows has no equal one above it.
    strict = summed.withColumn("_above", F.min("_above").over(Window.partitionBy("_partition", measure)))
    total = F.col("_above") + F.coalesce("_before", F.lit(0))
    return strict.join(F.broadcast(sums), "_partition").select(*df.columns, total.alias(alias))


def first_rows(df: DataFrame, n: int = 5, order: Sequence[str | tuple[str, bool]] | None = None) -> DataFrame:
    """The first ``n`` rows of ``order`` (any ``n`` rows when no order is given)."""
    if order is None:
        return df.limit(n)
    return df.orderBy(*sort_keys(order)).limit(n)
