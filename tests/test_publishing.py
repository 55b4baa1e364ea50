"""Marts published over JDBC and read back in ranges; numbered rows."""

from __future__ import annotations

import pytest

from saleslake.operators import number_rows
from saleslake.plans import serving


def test_round_trip_keeps_types_and_nulls(spark):
    rows = [(None, 1, 2.5), ("it's", None, None), ("b", 3, 0.1), ("é", 4, 1e300)]
    mart = spark.createDataFrame(rows, "k string, n bigint, total_sales double")
    back = serving.jdbc_roundtrip(mart, serving.jdbc_url(spark), "kept_types", key="k", parts=3)
    assert back.schema == mart.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_numbered_rows(spark, n):
    rows = [((i * 7919) % 97 if i % 10 else None, i) for i in range(n)]
    got = {r.i: r.position for r in number_rows(spark.createDataFrame(rows, "k int, i int").repartition(7), [("k", True), "i"]).collect()}
    want = sorted(rows, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    assert got == {i: at for at, (_, i) in enumerate(want, 1)}
