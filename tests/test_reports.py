"""Serving, feed, text, quality and analytics jobs agree with DuckDB SQL stating the same results."""

from __future__ import annotations

import pytest
from support import assert_same_bag

from saleslake.plans import analytics, gold, month_end, quality, serving


def test_rejected_lines_quarantine(spark, tiny):
    assert_same_bag(quality.rejected_lines_job(spark, tiny), tiny, quality.REJECTED_LINES_SQL)


def test_reconciliation_all_ok(spark, tiny):
    rows = quality.revenue_reconciliation_job(spark, tiny).collect()
    assert {r.check for r in rows} == {
        "enriched_rows", "ranking_revenue", "lifetime_revenue", "monthly_vs_yearly", "unknown_country_revenue", "lifetime_units"
    }
    assert all(r.ok for r in rows), rows
    stale = spark.table("gold.gold_monthly_sales").where("month <> 12").checkpoint()
    gold.publish(stale, "gold_monthly_sales")
    assert {r.check for r in quality.revenue_reconciliation(spark).collect() if not r.ok} == {"monthly_vs_yearly"}


def test_repeat_gaps_spread_over_partitions(spark, sf):
    from saleslake.plans.analytics import _fact, repeat_purchase_gaps

    assert_same_bag(repeat_purchase_gaps(_fact(spark, sf), partitions=9), sf, analytics.REPEAT_PURCHASE_GAPS_SQL)


def test_export_json_round_trip(spark, odd, scratch):
    import json

    mart = gold.customer_lifetime_value_lazy(spark, odd)
    out = serving.export_json(mart, str(scratch / "export"), "customer_no")
    expected = {tuple(r) for r in mart.collect()}
    got = set()
    for r in out.collect():
        obj = json.loads(r.json)
        assert list(obj) == ["customer_no", "total_orders", "total_quantity", "total_sales"]
        assert obj["customer_no"] == r.customer_no
        got.add(tuple(obj.values()))
    assert got == expected
    # Written twice, the folder holds one copy.
    again = serving.export_json(mart, str(scratch / "export"), "customer_no")
    assert again.count() == len(expected)


def test_json_records_write_nulls(spark):
    from saleslake.sources import to_json_records

    df = spark.createDataFrame([("a", None), ("b\"q", 1.5)], "k string, v double")
    rows = sorted(r.json for r in to_json_records(df).collect())
    assert rows == ['{"k":"a","v":null}', '{"k":"b\\"q","v":1.5}']


def test_stamp_clash_is_an_error(spark):
    import datetime as dt

    from saleslake.operators import stamp

    with pytest.raises(ValueError):
        stamp(spark.createDataFrame([(1,)], "Year int"), dt.date(2024, 1, 15))


def test_equal_products_share_their_class(spark):
    lines = spark.createDataFrame([("a", 4, 10.0), ("b", 2, 20.0), ("c", 1, 15.0), ("d", 5, 1.0), ("SHIP", 1, 900.0)], "ProductNo string, Quantity int, Price double")
    rows = {r.product_no: (r.share_above, r.abc_class) for r in analytics.product_abc_classes(lines).collect()}
    assert rows == {"a": (0.0, "A"), "b": (0.0, "A"), "c": (0.8, "B"), "d": (0.95, "C")}


def test_running_a_report_again_replaces_only_its_own(spark, tiny, scratch):
    import datetime as dt

    from saleslake.plans.tables import load

    lines, path = load(spark, tiny, "txn_lines"), str(scratch / "reports")
    first, second = dt.date(2022, 3, 1), dt.date(2022, 4, 1)
    month_end.store_reports(month_end.month_end_reports(lines, [first, second]), path)
    before = {tuple(r) for r in spark.read.parquet(path).collect()}
    month_end.store_reports(month_end.month_end_reports(lines.where("Quantity = '1'"), [second]), path)
    after = {tuple(r) for r in spark.read.parquet(path).collect()}
    assert {r for r in after if r[-1] == first} == {r for r in before if r[-1] == first} != set()
    assert {r for r in after if r[-1] == second} != {r for r in before if r[-1] == second}
