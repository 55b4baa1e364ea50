"""Gold marts: top products per country, sales per year and month, customer lifetime value.

Each mart is a pure transform of silver tables plus a ``*_job`` that builds
it from a folder of raw tables and publishes it, replacing the previous
copy, as a catalog table in the ``gold`` database (or over JDBC with
``publish(..., jdbc_url=...)``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import added, parse_mdy, revenue
from saleslake.operators import keep_top, rename, top_k
from saleslake.operators.columns import STAMP_COLUMNS
from saleslake.plans import cleaning, silver
from saleslake.sources import read_table, save_table, write_jdbc

GOLD_DB = "gold"
MARTS = ["gold_top_products", "gold_sales_country_year", "gold_monthly_sales", "gold_customer_lifetime_value"]


def _unstamped(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in STAMP_COLUMNS if c in df.columns])


def top_products(ranking: DataFrame, k: int = 5) -> DataFrame:
    """Ranks 1..k per country with ties at the cut; the NULL country is a group."""
    top = keep_top(ranking, k)
    named = rename(top, {"CountryName": "country", "ProductNo": "product_no", "ProductName": "product_name"})
    return named.select("country", "product_no", "product_name", "total_sales", "total_quantity", "rank")


def known_country_periods(fact: DataFrame, customers: DataFrame, countries: DataFrame, grain: str) -> DataFrame:
    """``revenue`` (exact) and units per sale period (grain 'year' or 'month') and known country.

    Lines are summed per (customer, period) first, so the customer lookup
    joins one row per customer and period, not one per line; customers whose
    country is not found are then dropped.
    """
    d = _unstamped(fact).withColumn("_sale_date", parse_mdy("Date"))
    periods = [F.year("_sale_date").cast("int").alias("year")]
    if grain == "month":
        periods.append(F.month("_sale_date").cast("int").alias("month"))
    per_customer = d.groupBy("CustomerNo", *periods).agg(
        revenue().alias("_revenue"), F.sum(F.col("Quantity").cast("bigint")).alias("_units")
    )
    known = per_customer.join(silver.customer_country(customers, countries), "CustomerNo").where(F.col("CountryName").isNotNull())
    keys = ["year", "month"] if grain == "month" else ["year"]
    return known.groupBy(*keys, F.col("CountryName").alias("country")).agg(added("_revenue").alias("revenue"), F.sum("_units").alias("total_quantity"))


def _with_total_sales(totals: DataFrame) -> DataFrame:
    keys = totals.columns[:-2]
    return totals.select(*keys, F.col("revenue.value").alias("total_sales"), "total_quantity")


def sales_country_year(fact: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Revenue and units per sale year and known country; an unparsed date is a NULL year."""
    return _with_total_sales(known_country_periods(fact, customers, countries, "year"))


def monthly_sales(fact: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Revenue and units per sale month and known country; months without sales have no row."""
    return _with_total_sales(known_country_periods(fact, customers, countries, "month"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer of the fact: distinct orders, units and historical revenue (no forecast).

    The distinct count is planned as a partial aggregation on (customer,
    order) before a shuffle on the customer, so a hot customer is combined in
    every map task.
    """
    return (
        _unstamped(fact)
        .groupBy(F.col("CustomerNo").alias("customer_no"))
        .agg(
            F.count_distinct("TransactionNo").alias("total_orders"),
            F.sum(F.col("Quantity").cast("bigint")).alias("total_quantity"),
            revenue()["value"].alias("total_sales"),
        )
    )


def publish(df: DataFrame, name: str, db: str = GOLD_DB, jdbc_url: str | None = None, jdbc_properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replaces mart ``name``: a catalog table ``db.name``, or a JDBC table when ``jdbc_url`` is given."""
    spark = df.sparkSession
    if jdbc_url:
        write_jdbc(df, jdbc_url, name, jdbc_properties)
        return df
    qualified = f"{db}.{name}"
    save_table(df, qualified, location=silver.database_location(spark, db))
    return read_table(spark, qualified)


# ----------------------------------------------------------------------------
# Jobs over a folder of raw tables


def gold_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Saves the silver ranking, reads it back, keeps ranks 1-5 and publishes the mart."""
    silver.product_ranking_job(spark, root)
    ranking = read_table(spark, f"{silver.SILVER_DB}.product_ranking")
    return publish(top_products(ranking), "gold_top_products")


def gold_sales_country_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and publishes revenue per sale year and known country."""
    t = silver.silver_tables(spark, root)
    return publish(sales_country_year(t["fact_transactions"], t["dim_customers"], t["dim_countries"]), "gold_sales_country_year")


def gold_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and publishes revenue per sale month and known country."""
    t = silver.silver_tables(spark, root)
    return publish(monthly_sales(t["fact_transactions"], t["dim_customers"], t["dim_countries"]), "gold_monthly_sales")


def gold_customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and publishes each buying customer's orders, units and revenue."""
    t = silver.silver_tables(spark, root)
    return publish(customer_lifetime_value(t["fact_transactions"]), "gold_customer_lifetime_value")


def top_products_lazy(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The top-products mart computed without writing anything, ranking only what can reach the top."""
    return top_products(top_k(silver.product_sales_from(spark, root), ["CountryName"], "_revenue", k), k)


def monthly_sales_lazy(spark: SparkSession, root: str) -> DataFrame:
    """The monthly-sales mart computed without writing anything."""
    t = silver.silver_tables(spark, root)
    return monthly_sales(t["fact_transactions"], t["dim_customers"], t["dim_countries"])


def customer_lifetime_value_lazy(spark: SparkSession, root: str) -> DataFrame:
    """The customer-lifetime mart computed without writing anything."""
    return customer_lifetime_value(silver.silver_tables(spark, root)["fact_transactions"])


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with for the marts.

TOP_PRODUCTS_SQL = cleaning.with_base(
    "SELECT CountryName AS country, ProductNo AS product_no, ProductName AS product_name, total_sales, "
    "total_quantity, rank FROM ranking WHERE rank <= 5",
    silver.PRODUCT_RANKING_CTE_SQL,
)
KNOWN_COUNTRY_CTE_SQL = """
known AS (
  SELECT f.*, k.CountryName AS country FROM fact f
  JOIN dim_customers c ON f.CustomerNo = c.CustomerNo
  JOIN dim_countries k ON c.CountryID = k.CountryID
)
"""
SALES_COUNTRY_YEAR_SQL = cleaning.with_base(
    "SELECT CAST(year(sale_date) AS INTEGER) AS year, country, CAST(sum(amount) AS DOUBLE) AS total_sales, "
    "CAST(sum(Quantity) AS BIGINT) AS total_quantity FROM known GROUP BY 1, 2",
    KNOWN_COUNTRY_CTE_SQL,
)
MONTHLY_SALES_CTE_SQL = (
    KNOWN_COUNTRY_CTE_SQL.strip()
    + """,
monthly AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, country,
    CAST(sum(amount) AS DOUBLE) AS total_sales, CAST(sum(Quantity) AS BIGINT) AS total_quantity
  FROM known GROUP BY 1, 2, 3
)
"""
)
MONTHLY_SALES_SQL = cleaning.with_base("SELECT * FROM monthly", MONTHLY_SALES_CTE_SQL)
LIFETIME_CTE_SQL = """
lifetime AS (
  SELECT CustomerNo AS customer_no, count(DISTINCT TransactionNo) AS total_orders,
    CAST(sum(Quantity) AS BIGINT) AS total_quantity, CAST(sum(amount) AS DOUBLE) AS total_sales
  FROM fact GROUP BY CustomerNo
)
"""
CUSTOMER_LIFETIME_VALUE_SQL = cleaning.with_base("SELECT * FROM lifetime", LIFETIME_CTE_SQL)
