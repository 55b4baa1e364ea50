"""Customer history and identities, basket analysis, approximate answers and sampling."""

from __future__ import annotations

import math

import pytest
from support import assert_same_bag, duck

from saleslake.plans import approx, baskets, cleaning, customers, silver
from saleslake.plans.tables import load


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_history_matches_duckdb_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_bag(customers.history_scd2(load(spark, root, "customers")), root, customers.CUSTOMER_HISTORY_SCD2_SQL)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_identity_clusters_match_duckdb_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_bag(customers.resolve_identities(load(spark, root, "customers")), root, customers.CUSTOMER_IDENTITY_RESOLUTION_SQL)


def test_identity_links_chain(spark):
    # Made-up accounts: a-b share one address, b-c another (case and padding differ), d has none.
    rows = [("a", " X@mail.test"), ("b", "x@mail.test"), ("b", "y@mail.test"), ("c", "Y@MAIL.TEST "), ("d", ""), ("e", None)]
    df = spark.createDataFrame(rows, "CustomerNo string, Email string")
    got = {r.customer_no: (r.cluster_id, r.cluster_size) for r in customers.resolve_identities(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_upsert_is_idempotent(spark, tiny):
    from saleslake.sources import save_table

    records = customers.versioned_rows(load(spark, tiny, "customers"))
    table = "silver.customer_upsert_test"
    save_table(customers.latest_per_customer(records.limit(0)), table, location=silver.database_location(spark, "silver"))
    once = customers.upsert_table(spark, table, records)
    first = sorted(map(tuple, once.collect()))
    twice = sorted(map(tuple, customers.upsert_table(spark, table, records).collect()))
    assert first == twice
    assert_same_bag(spark.table(table), tiny, customers.CUSTOMER_UPSERT_SQL)


@pytest.mark.parametrize("folder", ["tiny", "sf"])
def test_pairs_and_itemsets_match_duckdb_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_bag(baskets.product_pairs_job(spark, root), root, baskets.PRODUCT_PAIRS_SQL)
    assert_same_bag(baskets.frequent_itemsets_job(spark, root), root, baskets.FREQUENT_ITEMSETS_SQL)


def test_order_items_keep_no_input_task_in_memory(spark):
    lines = spark.createDataFrame([("t1", "a"), ("t1", "a"), ("t1", "b")], "TransactionNo string, ProductNo string")
    items = baskets.order_items(lines)
    text = items._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in text and text.count("Exchange ") == 1
    assert sorted(map(tuple, items.collect())) == [("t1", "a"), ("t1", "b")]


def test_pairs_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 2)
    orders = {"t1": "abc", "t2": "ab", "t3": "cb", "t4": "a", "t5": "a"}
    lines = spark.createDataFrame([(t, p) for t, products in orders.items() for p in products], "TransactionNo string, ProductNo string")
    got = {(r.product_a, r.product_b): (r.orders, round(r.similarity, 6)) for r in baskets.similar_pairs(lines).collect()}
    assert got == {("a", "b"): (2, 0.57735), ("a", "c"): (1, 0.353553), ("b", "c"): (2, 0.816497)}
    assert [tuple(r) for r in baskets.product_pairs(lines, 3).collect()] == []


def test_min_support_is_exact():
    assert baskets.min_support_count(700, 0.01) == 7
    assert baskets.min_support_count(701, 0.01) == 8


def test_approx_distinct_within_five_percent(spark, sf):
    exact = dict(
        ((y, m), (n, lines))
        for y, m, n, lines in duck(
            sf,
            cleaning.with_base(
                "SELECT year(sale_date), month(sale_date), count(DISTINCT CustomerNo), count(*) FROM fact "
                "WHERE sale_date IS NOT NULL GROUP BY 1, 2"
            ),
        )[1]
    )
    got = approx.approx_distinct_customers_job(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        n, lines = exact[(r.year, r.month)]
        assert r.lines == lines
        assert abs(r.approx_customers - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, sf):
    _, rows = duck(sf, cleaning.with_base("SELECT CountryName, CAST(Quantity AS DOUBLE) * Price FROM enriched"))
    by_country: dict = {}
    for c, a in rows:
        by_country.setdefault(c, []).append(a)
    got = approx.approx_line_amount_quantiles_job(spark, sf).collect()
    assert len(got) == len(by_country)

    def exact(values, r):
        k = max(1, math.ceil(r * len(values)))
        return values[min(k, len(values)) - 1]

    for row in got:
        values = sorted(by_country[row.country])
        assert row.lines == len(values)
        for r, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = exact(values, max(r - 0.01, 0.0)), exact(values, min(r + 0.01, 1.0))
            assert lo <= est <= hi


def test_approx_top_products_bounds(spark, sf):
    _, rows = duck(sf, cleaning.with_base("SELECT ProductNo, sum(Quantity) FROM fact GROUP BY 1"))
    exact = {p: float(u) for p, u in rows}
    total = sum(exact.values())
    got = {r.product_no: r.est_units for r in approx.approx_top_products_job(spark, sf).collect()}
    for p, u in exact.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * total


def test_sample_is_reproducible_and_bounded(spark, sf):
    a = approx.stratified_line_sample(spark, sf, 0.01, seed=7)
    b = approx.stratified_line_sample(spark, sf, 0.01, seed=7)
    rows_a, rows_b = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert rows_a == rows_b
    _, strata = duck(sf, cleaning.with_base("SELECT CountryName, count(*) FROM enriched GROUP BY 1"))
    sizes: dict = {}
    for r in rows_a:
        sizes[r[-1]] = sizes.get(r[-1], 0) + 1
    f = 0.01
    for country, n in strata:
        k = sizes.get(country, 0)
        assert abs(k - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1


@pytest.mark.parametrize("partitions", [None, 1, 5, 13])
def test_history_spread_over_partitions(spark, odd, partitions):
    df = customers.history_scd2(load(spark, odd, "customers"), partitions=partitions)
    assert_same_bag(df, odd, customers.CUSTOMER_HISTORY_SCD2_SQL)
