"""The whole flow: raw datasets → silver tables → gold marts, re-runnable after a stop.

Every step replaces what it owns (an overwrite of a dataset, a table or the
rows of a table), so running again after a failure, or twice, gives the same
results with no doubled rows. Gold reads the saved silver tables, which also
cuts the lineage between layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans import bronze, cleaning, gold, silver
from saleslake.plans.tables import RUN_DATE
from saleslake.sources import read_table

SILVER_TABLES = ["dim_countries", "dim_customers", "dim_products", "fact_transactions", "product_ranking"]


def silver_build(spark: SparkSession, raw_root: str, run_date: dt.date = RUN_DATE, db: str = silver.SILVER_DB) -> DataFrame:
    """Builds the silver tables from the raw datasets of one run date and reports their row counts."""
    raw = {name: bronze.read_raw(spark, raw_root, name, run_date) for name in ("countries", "customers", "products", "txn_lines")}
    silver.write_silver(silver.dim_countries(raw["countries"], run_date), "dim_countries", db)
    silver.write_silver(silver.dim_customers(raw["customers"], run_date), "dim_customers", db)
    silver.write_silver(silver.dim_products(raw["products"], run_date), "dim_products", db)
    silver.write_silver(silver.fact_transactions(raw["txn_lines"], run_date), "fact_transactions", db)
    saved = {n: read_table(spark, f"{db}.{n}") for n in SILVER_TABLES[:4]}
    sales = silver.product_sales_exact(saved["fact_transactions"], saved["dim_customers"], saved["dim_countries"], saved["dim_products"])
    silver.write_ranking(silver.product_ranking(sales), db)
    return table_counts(spark, db, SILVER_TABLES)


def table_counts(spark: SparkSession, db: str, names: list[str]) -> DataFrame:
    """Row count of each named table of ``db``."""
    parts = [read_table(spark, f"{db}.{n}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", F.col("rows").cast("bigint"))


def gold_build(spark: SparkSession, silver_db: str = silver.SILVER_DB, gold_db: str = gold.GOLD_DB) -> DataFrame:
    """Publishes the four marts from the saved silver tables and reports rows and revenue of each."""
    t = {n: read_table(spark, f"{silver_db}.{n}") for n in SILVER_TABLES}
    marts = {
        "gold_top_products": gold.top_products(t["product_ranking"]),
        "gold_sales_country_year": gold.sales_country_year(t["fact_transactions"], t["dim_customers"], t["dim_countries"]),
        "gold_monthly_sales": gold.monthly_sales(t["fact_transactions"], t["dim_customers"], t["dim_countries"]),
        "gold_customer_lifetime_value": gold.customer_lifetime_value(t["fact_transactions"]),
    }
    for name, df in marts.items():
        gold.publish(df, name, gold_db)
    parts = [
        read_table(spark, f"{gold_db}.{n}").agg(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("total_sales")).select(
            F.lit(n).alias("mart"), "rows", "total_sales"
        )
        for n in marts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mart", F.col("rows").cast("bigint"), F.col("total_sales").cast("double"))


def lakehouse_refresh(
    spark: SparkSession,
    feeds: Mapping[str, bronze.Feed],
    raw_root: str,
    run_date: dt.date = RUN_DATE,
    silver_db: str = silver.SILVER_DB,
    gold_db: str = gold.GOLD_DB,
) -> DataFrame:
    """Lands the feeds, builds silver and publishes gold; reports each mart's rows and revenue."""
    bronze.ingest(spark, feeds, raw_root, run_date)
    silver_build(spark, raw_root, run_date, silver_db)
    return gold_build(spark, silver_db, gold_db)


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with



BRONZE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, count(*) AS rows, {cleaning.STAMP_SQL} FROM {t}" for t in ("txn_lines", "products", "customers", "countries")
)
SILVER_BUILD_SQL = cleaning.with_base(
    """
SELECT 'dim_countries' AS "table", count(*) AS rows FROM dim_countries
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_transactions', count(*) FROM fact
UNION ALL SELECT 'product_ranking', count(*) FROM ranking
""",
    silver.PRODUCT_RANKING_CTE_SQL,
)
LAKEHOUSE_REFRESH_SQL = cleaning.with_base(
    """
SELECT 'gold_top_products' AS mart, count(*) AS rows, sum(total_sales) AS total_sales FROM ranking WHERE rank <= 5
UNION ALL SELECT 'gold_sales_country_year', count(*), sum(total_sales) FROM yearly
UNION ALL SELECT 'gold_monthly_sales', count(*), sum(total_sales) FROM monthly
UNION ALL SELECT 'gold_customer_lifetime_value', count(*), sum(total_sales) FROM lifetime
""",
    silver.PRODUCT_RANKING_CTE_SQL.strip()
    + ",\n"
    + gold.MONTHLY_SALES_CTE_SQL.strip()
    + ",\n"
    + gold.LIFETIME_CTE_SQL.strip()
    + """,
yearly AS (
  SELECT year, country, sum(total_sales) AS total_sales FROM monthly GROUP BY year, country
)
""",
)
