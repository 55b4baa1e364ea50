"""Helpers for comparing Spark results with DuckDB SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

from pathlib import Path

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in sorted(p.stem for p in Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if type(v).__name__ == "Decimal":
        return _norm(float(v), digits)
    return v


def bag(rows: Iterable[Iterable], digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_bag(df, root: str, sql: str, digits: int = 10, check_columns: bool = True) -> None:
    """The Spark DataFrame and the DuckDB query return the same rows (floats to ``digits`` digits)."""
    cols, expected = duck(root, sql)
    actual_rows = [tuple(r) for r in df.collect()]
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    a, e = bag(actual_rows, digits), bag(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{len(actual_rows)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
