"""Sources and sinks: JDBC publishing, history-keeping raw landing, CSV reading."""

from __future__ import annotations

import datetime as dt

from saleslake.plans import gold, serving


def test_jdbc_publish_twice_leaves_one_copy(spark, tiny, scratch):
    mart = gold.customer_lifetime_value_lazy(spark, tiny)
    url = f"jdbc:derby:{scratch}/db;create=true"
    first = serving.jdbc_roundtrip(mart, url, "gold_clv_test")
    second = serving.jdbc_roundtrip(mart, url, "gold_clv_test")
    assert [(f.name, f.dataType) for f in first.schema] == [(f.name, f.dataType) for f in mart.schema]
    expected = sorted(tuple(r) for r in mart.collect())
    assert sorted(tuple(r) for r in second.collect()) == expected
