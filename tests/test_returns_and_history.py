"""Returns matched with purchases, customer details at the sale date, rank movement, and hot keys in lookups."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from support import assert_same_bag

from saleslake.operators import enrich
from saleslake.plans import customers, returns, silver
from saleslake.plans.tables import TXN_SCHEMA, load


def _slow_net_sales(lines):
    """One stack of purchased units per customer and product; ``lines`` are (order, date, product, customer, units, price)."""
    stacks, gross, back, units = defaultdict(list), defaultdict(Fraction), defaultdict(Fraction), defaultdict(int)
    for order, day, product, customer, n, price in sorted(lines, key=lambda r: (r[1], r[4] < 0, r[0], r[5])):
        stack = stacks[customer, product]
        if n > 0:
            stack += [(day, price)] * n
            gross[day.year, day.month] += n * Fraction(str(price))
        for _ in range(min(-n, len(stack))):
            bought, paid = stack.pop()
            back[bought.year, bought.month] += Fraction(str(paid))
            units[bought.year, bought.month] += 1
    return sorted((*m, float(gross[m]), units[m], float(back[m]), float(gross[m] - back[m])) for m in gross)


def _same_months(got, want):
    got = sorted(map(tuple, got.collect()))
    assert [r[:2] + r[3:4] for r in got] == [r[:2] + r[3:4] for r in want]
    for a, b in zip(got, want):
        assert a[2:] == pytest.approx(b[2:], rel=1e-12, abs=1e-9)


def test_returns_cancel_the_latest_units(spark):
    """Made-up lines of few customers, products and days, so that ties and returns without a purchase are common."""
    rnd = random.Random(3)
    lines = []
    for i in range(1500):
        n = rnd.choice([1, 2, 3, 5, -1, -2, -4])
        day = dt.date(2022, rnd.choice([1, 2, 3]), rnd.randint(1, 6))
        lines.append((f"{'C' if n < 0 else 'T'}{rnd.randint(1, 40)}", day, rnd.choice("PQ"), rnd.choice("ABC"), n, rnd.choice([0.1, 2.5, 7.0])))
    rows = [(o, f"{d.month}/{d.day}/{d.year}", p, c, str(n), str(x) if n > 0 else None, None) for o, d, p, c, n, x in lines]
    rows += [("C9", "1/1/2022", None, "A", "-1", "1", None), ("C9", "n/a", "P", "A", "-1", "1", None), ("T9", None, "P", "A", "1", "1", None)]
    _same_months(returns.net_sales(spark.createDataFrame(rows, TXN_SCHEMA)), _slow_net_sales(lines))


def test_net_sales_of_the_web_shop(spark, sf):
    lines = load(spark, sf, "web_lines")
    got = returns.net_sales_job(spark, sf)
    events = returns._events(lines).collect()
    plain = [(r.TransactionNo or "~", r.sale_date, r.ProductNo, r.CustomerNo, r.change, r.Price or 0) for r in events]
    _same_months(got, _slow_net_sales(plain))


def test_customer_details_at_the_sale_date(spark, tiny, odd):
    for root in (tiny, odd):
        assert_same_bag(customers.fact_at_sale_date_job(spark, root), root, customers.FACT_AT_SALE_DATE_SQL)


def test_sales_before_between_and_after_versions(spark):
    """A made-up customer who moves twice, once within a moment, and one without versions."""
    at = [dt.datetime(2022, 3, 1, 12), dt.datetime(2022, 5, 1), dt.datetime(2022, 5, 1)]
    moves = [("A", "f", "l", "e", country, when) for country, when in zip((1, 2, 3), at)]
    versions = customers.customer_versions(spark.createDataFrame(moves, "CustomerNo string, FirstName string, LastName string, Email string, CountryID int, updated_at timestamp"))
    days = {"2/1/2022": 1, "3/1/2022": 1, "4/30/2022": 1, "5/1/2022": 3, "6/1/2022": 3, None: 3, "2/30/2022": 3}
    lines = [("T", d, "P", c, 1, 1.0) for d in days for c in "AB"]
    fact = spark.createDataFrame(lines, "TransactionNo string, Date string, ProductNo string, CustomerNo string, Quantity int, Price double")
    countries = spark.createDataFrame([(3, "Z")], "CountryID int, CountryName string")
    got = customers.fact_at_sale_date(fact, versions, countries).collect()
    assert len(got) == len(lines)
    assert {r.Date: r.CountryID for r in got if r.CustomerNo == "A"} == days
    assert all(r.CountryID is None for r in got if r.CustomerNo == "B")
    assert {r.CountryName for r in got if r.CountryID == 3} == {"Z"}


def test_rank_movement_keeps_each_date(spark, tiny):
    for _ in range(2):
        assert_same_bag(silver.product_rank_movement_job(spark, tiny), tiny, silver.PRODUCT_RANK_MOVEMENT_SQL)


def test_lookup_deals_a_frequent_key_over_all_tasks(spark):
    """Half of all made-up lines belong to one customer, and some have none."""
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        key = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 10 != 1, F.col("id").cast("string"))
        lines = spark.range(40_000).select("id", key.alias("k"))
        names = spark.createDataFrame([("hot", 1), ("7", 2), ("none", 3)], "k string, n int").groupBy("k").agg(F.max("n").alias("n"))
        joined = enrich(lines, [(names, "k")]).withColumn("task", F.spark_partition_id()).persist()
        assert joined.count() == 40_000 and joined.select("id").distinct().count() == 40_000
        assert joined.where("k = 'hot' and n = 1").count() == 20_000 and joined.where("n is not null").count() == 20_001
        for part in ("k = 'hot'", "k is null"):
            rows = [r["count"] for r in joined.where(part).groupBy("task").count().collect()]
            assert len(rows) >= 7 and max(rows) < 0.3 * sum(rows)
        joined.unpersist()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
