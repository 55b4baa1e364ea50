"""Revenue totals against Python fractions, for any finite price."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from saleslake.functions import added, revenue
from saleslake.plans import gold, silver
from saleslake.plans.tables import TXN_SCHEMA

PRICES = ["1e20", "0.000000001", "0.000000005", "19.99", "0.1", "1234567.12345678", "99999999.99", "1e12", "123456789012.34", "1e300", "5e-324"]


@pytest.mark.parametrize("prices", [[p] for p in PRICES] + [PRICES, PRICES[1:-2], PRICES[1:7] * 50])
def test_totals_are_exact(spark, prices):
    rows = [(i % 3 + 1, float(p), i % 2) for i, p in enumerate(prices)]
    want = float(sum(q * Fraction(prices[i]) for i, (q, _, _) in enumerate(rows)))
    frame = spark.createDataFrame(rows, "Quantity int, Price double, part int")
    once = frame.agg(revenue().alias("r")).first().r.value
    twice = frame.groupBy("part").agg(revenue().alias("r")).agg(added("r").alias("r")).first().r.value
    assert once == pytest.approx(want, rel=1e-15) and twice == pytest.approx(want, rel=1e-15)


def test_marts_take_any_clean_price(spark):
    """Made-up lines with a huge and a tiny price."""
    rows = [(f"T{i}", "1/2/2022", "P", "C", "2", p, None) for i, p in enumerate(["1e20", "0.000000001", "3.5"])]
    lines = spark.createDataFrame(rows, TXN_SCHEMA)
    for part, want in ((lines, 2e20 + 7), (lines.where("Price != '1e20'"), 7.000000002)):
        fact = silver.fact_transactions(part)
        customers = spark.createDataFrame([("C", "a", "b", "c", 1)], "CustomerNo string, FirstName string, LastName string, Email string, CountryID int")
        countries = spark.createDataFrame([(1, "X")], "CountryID int, CountryName string")
        products = spark.createDataFrame([("P", "N")], "ProductNo string, ProductName string")
        sales = silver.product_sales_exact(fact, customers, countries, products)
        marts = [sales, silver.product_ranking(sales), gold.monthly_sales(fact, customers, countries), gold.sales_country_year(fact, customers, countries), gold.customer_lifetime_value(fact)]
        for mart in marts:
            assert mart.agg(F.sum("total_sales")).first()[0] == pytest.approx(want, rel=1e-14)
