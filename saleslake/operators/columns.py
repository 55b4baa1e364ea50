"""Column-level operators: projection, renaming, constants, stamps, casts, filters.

All of them are narrow transformations (no shuffle) and compose with
``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

STAMP_COLUMNS = ("year", "month", "day")


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns (names may contain spaces); a missing name is a no-op."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Removes columns; a missing name is a no-op."""
    return df.drop(*[c for c in columns if c in df.columns])


def with_constants(df: DataFrame, values: Mapping[str, object], types: Mapping[str, str | DataType] | None = None) -> DataFrame:
    """Adds constant columns; a None value becomes a typed NULL (string unless typed)."""
    types = types or {}
    cols = {}
    for name, value in values.items():
        lit = F.lit(value)
        if value is None or name in types:
            lit = lit.cast(types.get(name, "string"))
        cols[name] = lit
    return df.withColumns(cols)


def derive(df: DataFrame, expressions: Mapping[str, str | Column]) -> DataFrame:
    """Adds columns from SQL expressions or Column objects, in order."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in expressions.items()})


def stamp(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Adds the run date as int columns year, month, day.

    Raises when the input already has a column of one of these names, since the
    stamp would silently replace source data.
    """
    lower = {c.lower() for c in df.columns}
    clash = [c for c in STAMP_COLUMNS if c in lower]
    if clash:
        raise ValueError(f"stamp columns clash with source columns: {clash}")
    return df.withColumns(
        {
            "year": F.lit(run_date.year).cast("int"),
            "month": F.lit(run_date.month).cast("int"),
            "day": F.lit(run_date.day).cast("int"),
        }
    )


def coerce(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Casts columns in place; a malformed value becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def require(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows where every listed column is non-NULL (empty strings stay)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_positive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows whose listed columns are all strictly above zero; NULL fails."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return df.where(cond)


def keep_matched(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows whose looked-up attribute was found (is non-NULL)."""
    return df.where(F.col(column).isNotNull())


def flatten(df: DataFrame, paths: Mapping[str, str | Column]) -> DataFrame:
    """Lifts nested struct fields (dotted paths) or expressions to top-level columns."""
    return df.select(*[(F.col(p) if isinstance(p, str) else p).alias(name) for name, p in paths.items()])
