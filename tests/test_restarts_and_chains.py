"""Long chains of links, restarts over leftovers, extreme values, repeatable samples."""

from __future__ import annotations

import os

from saleslake.operators.components import connected_components
from saleslake.plans import analytics, approx, customers
from saleslake.sources import catalog


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 501), (501, 501), (None, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**{i: 0 for i in range(101)}, 500: 500, 501: 500}


def test_identities_chain_over_300_customers(spark):
    """Made-up customers; each shares one address with the next."""
    rows = [(f"{i:04d}", f" A{j}@X.example ") for i in range(300) for j in (i, i + 1)] + [("9999", None)]
    found = customers.resolve_identities(spark.createDataFrame(rows, "CustomerNo string, Email string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {("0000", 300), ("9999", 1)}


def test_table_is_saved_over_leftovers_of_a_stopped_run(spark, scratch):
    catalog.ensure_database(spark, "leftovers", str(scratch / "db"))
    os.makedirs(scratch / "db" / "t" / "_temporary" / "0")
    for n in (3, 5):
        catalog.save_table(spark.range(n).toDF("id"), "leftovers.t")
        assert spark.table("leftovers.t").count() == n


def test_returned_units_at_the_least_integer(spark):
    lines = spark.createDataFrame([("C1", "P", "-2147483648", "2")], "TransactionNo string, ProductNo string, Quantity string, Price string")
    assert analytics.returns_by_product(lines).first().returned_units == 2**31


def test_sample_does_not_depend_on_file_splits(spark, sf):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(map(str, approx.stratified_line_sample(spark, sf).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_very_high_prices_are_summed(spark):
    from saleslake.operators.aggregates import sales_totals

    lines = spark.createDataFrame([("a", 2147483647, 1e17), ("a", 1, 0.5)], "k string, Quantity int, Price double")
    (row,) = sales_totals(lines, ["k"]).collect()
    assert row.total_sales == 2147483647 * 1e17
