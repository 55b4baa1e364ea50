"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from saleslake.plans import analytics, gold, quality, serving, silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_each_task_before_the_shuffle(spark, tiny):
    text = plan(analytics.top_customers_per_country_job(spark, tiny))
    assert "WindowGroupLimit" in text


def test_pages_are_top_n(spark, tiny):
    assert "TakeOrderedAndProject" in plan(serving.customer_lifetime_page_job(spark, tiny))


def test_scan_prunes_columns_and_pushes_key_filters(spark, tiny):
    text = plan(gold.customer_lifetime_value_lazy(spark, tiny))
    assert "ReadSchema: struct<TransactionNo:string,ProductNo:string,CustomerNo:string,Quantity:string,Price:string>" in text
    assert "IsNotNull(TransactionNo)" in text and "IsNotNull(CustomerNo)" in text


def test_dimension_survivors_use_aggregation_not_windows(spark, tiny):
    t = silver.silver_tables(spark, tiny)
    for name in ("dim_countries", "dim_customers", "dim_products"):
        text = plan(t[name])
        assert "Window" not in text
        assert "Aggregate" in text


def test_repeated_lines_are_counted_after_one_shuffle(spark, tiny):
    text = plan(quality.duplicate_lines_job(spark, tiny))
    assert "REPARTITION_BY_COL" in text and text.count("Exchange ") == 1


def test_product_sales_keep_no_sum_per_customer_and_product(spark, tiny):
    """Nearly every line would have a sum of its own, held in the memory of one task."""
    grouped = re.findall(r"keys=\[([^\]]*)\]", plan(silver.sales_by_product_job(spark, tiny)))
    assert any("CountryName" in keys and "ProductNo" in keys for keys in grouped)
    assert not any("CustomerNo" in keys and "ProductNo" in keys for keys in grouped)
