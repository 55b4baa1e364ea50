"""The cleaned star schema and the marts agree with DuckDB SQL stating the same results."""

from __future__ import annotations

import pytest
from support import assert_same_bag

from saleslake.plans import gold, silver


@pytest.mark.parametrize(
    "build, sql",
    [
        (lambda s, r: silver.silver_tables(s, r)["dim_countries"], silver.DIM_COUNTRIES_SQL),
        (lambda s, r: silver.silver_tables(s, r)["dim_customers"], silver.DIM_CUSTOMERS_SQL),
        (lambda s, r: silver.silver_tables(s, r)["dim_products"], silver.DIM_PRODUCTS_SQL),
        (lambda s, r: silver.silver_tables(s, r)["fact_transactions"], silver.FACT_TRANSACTIONS_SQL),
        (silver.fact_enriched_job, silver.FACT_ENRICHED_SQL),
        (silver.sales_by_product_job, silver.SALES_BY_PRODUCT_SQL),
        (lambda s, r: silver.product_ranking(silver.sales_by_product_exact(silver.enriched_from(s, r))), silver.PRODUCT_RANKING_SQL),
        (gold.top_products_lazy, gold.TOP_PRODUCTS_SQL),
        (gold.monthly_sales_lazy, gold.MONTHLY_SALES_SQL),
        (gold.customer_lifetime_value_lazy, gold.CUSTOMER_LIFETIME_VALUE_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_duckdb_sql(spark, request, folder, build, sql):
    root = request.getfixturevalue(folder)
    assert_same_bag(build(spark, root), root, sql)


def test_sales_country_year(spark, sf):
    t = silver.silver_tables(spark, sf)
    df = gold.sales_country_year(t["fact_transactions"], t["dim_customers"], t["dim_countries"])
    assert_same_bag(df, sf, gold.SALES_COUNTRY_YEAR_SQL)
