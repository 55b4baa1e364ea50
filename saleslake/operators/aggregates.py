"""Grouping operators built on hash aggregation with map-side partial aggregation.

Every aggregate here is algebraic (sum, count, min over a struct), so Spark
combines rows inside each map task before the shuffle: a hot key costs one
partial row per task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType, TimestampNTZType, TimestampType

from saleslake.functions import revenue


def sales_totals(df: DataFrame, keys: Sequence[str | Column], quantity: str = "Quantity", price: str = "Price") -> DataFrame:
    """Per group: exact revenue (as ``_revenue``) and ``total_quantity``.

    NULL is a group in every key. ``total_sales`` is the revenue as double;
    ``_revenue`` keeps the exact sum for ranking and is dropped by callers.
    """
    return df.groupBy(*keys).agg(
        revenue(quantity, price).alias("_revenue"),
        F.sum(F.col(quantity).cast("bigint")).alias("total_quantity"),
    ).withColumn("total_sales", F.col("_revenue.value"))


def sales_by_period(df: DataFrame, date: Column, grain: str, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Revenue and units per calendar period of ``date`` (grain 'year' or 'month') and keys."""
    parts = [F.year(date).alias("year")]
    if grain == "month":
        parts.append(F.month(date).alias("month"))
    elif grain != "year":
        raise ValueError(f"unknown grain {grain!r}")
    return sales_totals(df, [*parts, *keys])


def distinct_count(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias or f"distinct_{column}"))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def order_key(columns: Sequence[tuple[str, bool]], schema: StructType) -> Column:
    """A struct whose natural (ascending) order is the given order, NULLs last.

    Each entry is (column name, descending). Used with ``min`` to pick a
    deterministic survivor per group in a single partial aggregation.
    """
    fields: list[Column] = []
    for i, (name, descending) in enumerate(columns):
        c = F.col(name)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append((_negate(c, schema[name].dataType) if descending else c).alias(f"v{i}"))
    return F.struct(*fields)


def _negate(c: Column, dtype: DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, IntegralType):
        return -c.cast("decimal(38,0)")
    if isinstance(dtype, NumericType):
        return -c
    raise TypeError(f"descending order is supported for numbers, dates and timestamps, not {dtype.simpleString()}")


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]], columns: Sequence[str]) -> DataFrame:
    """One row per key: the first row in ``order`` (NULLs last), with ``columns``.

    Implemented as ``min(struct(order..., payload...))`` per key: a single
    aggregate with partial aggregation, so a key holding a third of the rows
    is combined inside every map task before the shuffle.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    best = F.min(F.struct(order_key(order, df.schema).alias("k"), payload.alias("p"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.p.{c}").alias(c) for c in columns])
