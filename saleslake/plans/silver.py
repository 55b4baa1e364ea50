"""Silver layer: cleaned dimensions, the sales fact, enrichment and the product ranking.

Transforms take raw DataFrames and return DataFrames; the ``*_job``
functions read a folder of raw tables, write the catalog table the job owns
and return it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import added, revenue
from saleslake.operators import enrich, pick_first, rank_within, require, sales_totals, spread_join, stamp
from saleslake.operators.columns import STAMP_COLUMNS
from saleslake.plans import cleaning
from saleslake.plans.tables import RUN_DATE, load
from saleslake.session import source_tag, work_dir
from saleslake.sources import insert_overwrite, read_parquet, read_table, save_table, write_parquet

SILVER_DB = "silver"


def _unstamped(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in STAMP_COLUMNS if c in df.columns])


def dim_countries(countries: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One row per CountryID with a name; the survivor is the first name in code-point order.

    Rows missing a field are removed before picking, so they never displace a
    valid row of the same key. ``min`` aggregates partially in every task.
    """
    valid = require(_unstamped(countries), ["CountryID", "CountryName"])
    return stamp(valid.groupBy("CountryID").agg(F.min("CountryName").alias("CountryName")), run_date)


def dim_products(products: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One named row per ProductNo (exact text); the survivor's name is first in code-point order."""
    valid = require(_unstamped(products), ["ProductNo", "ProductName"])
    return stamp(valid.groupBy("ProductNo").agg(F.min("ProductName").alias("ProductName")), run_date)


CUSTOMER_ATTRIBUTES = ["FirstName", "LastName", "Email", "CountryID"]


def dim_customers(customers: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One current row per CustomerNo that has an e-mail.

    The survivor is the latest ``updated_at`` (NULL oldest), then the first in
    FirstName, LastName, Email, CountryID order with NULLs last.
    """
    valid = require(_unstamped(customers), ["CustomerNo", "Email"])
    order = [("updated_at", True)] + [(c, False) for c in CUSTOMER_ATTRIBUTES]
    current = pick_first(valid, ["CustomerNo"], order, CUSTOMER_ATTRIBUTES)
    return stamp(current, run_date)


def fact_transactions(lines: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Clean order lines with int Quantity and double Price; no de-duplication."""
    return stamp(cleaning.clean_lines(_unstamped(lines)), run_date)


ENRICHED_COLUMNS = [
    "TransactionNo",
    "Date",
    "ProductNo",
    "CustomerNo",
    "Quantity",
    "Price",
    "FirstName",
    "LastName",
    "Email",
    "CountryID",
    "CountryName",
    "ProductName",
]


def fact_enriched(fact: DataFrame, customers: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact line once, with customer, country (through the customer) and product attributes.

    Inputs are the cleaned tables, each unique on its key, so left joins
    neither lose nor repeat lines.
    """
    places = _unstamped(countries).select("CountryID", "CountryName")
    buyers = _unstamped(customers).select("CustomerNo", *CUSTOMER_ATTRIBUTES).join(places, "CountryID", "left")
    names = _unstamped(products).select("ProductNo", "ProductName")
    joined = enrich(_unstamped(fact).select(*cleaning.FACT_COLUMNS), [(buyers, "CustomerNo"), (names, "ProductNo")])
    return joined.select(*ENRICHED_COLUMNS)


def sales_by_product_exact(enriched: DataFrame) -> DataFrame:
    """Totals per (CountryName, ProductNo, ProductName), keeping the exact ``_revenue``."""
    return sales_totals(enriched, ["CountryName", "ProductNo", "ProductName"]).select(
        "CountryName", "ProductNo", "ProductName", "total_sales", "total_quantity", "_revenue"
    )


def customer_country(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """CustomerNo → CountryName (NULL when the country is unknown) from the cleaned dimensions."""
    cust = _unstamped(customers).select("CustomerNo", "CountryID")
    ctry = _unstamped(countries).select("CountryID", "CountryName")
    return cust.join(ctry, "CountryID", "left").select("CustomerNo", "CountryName")


def product_sales_exact(fact: DataFrame, customers: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """``sales_by_product_exact`` computed by aggregating between the dimension joins.

    Few lines share both customer and product, so a line first gets its
    customer's country, a hot customer's lines being dealt over all tasks.
    Summed per country and product, far fewer rows then look up the product
    name. Exact decimal sums add up to the same totals.
    """
    lines = _unstamped(fact).select("CustomerNo", "ProductNo", "Quantity", "Price")
    per_country = spread_join(lines, customer_country(customers, countries), "CustomerNo").groupBy("CountryName", "ProductNo").agg(
        revenue().alias("_revenue"),
        F.sum(F.col("Quantity").cast("bigint")).alias("total_quantity"),
    )
    names = _unstamped(products).select("ProductNo", "ProductName")
    out = per_country.join(names, "ProductNo", "left").groupBy("CountryName", "ProductNo", "ProductName").agg(
        added("_revenue").alias("_revenue"), F.sum("total_quantity").alias("total_quantity")
    )
    return out.select(
        "CountryName", "ProductNo", "ProductName", F.col("_revenue.value").alias("total_sales"), "total_quantity", "_revenue"
    )


def product_sales_from(spark: SparkSession, root: str) -> DataFrame:
    """``product_sales_exact`` built lazily from the raw tables in ``root``."""
    t = silver_tables(spark, root)
    return product_sales_exact(t["fact_transactions"], t["dim_customers"], t["dim_countries"], t["dim_products"])


def sales_by_product(enriched: DataFrame) -> DataFrame:
    """Revenue (exact decimal sum, as double) and units per country and product; NULL is a group."""
    return sales_by_product_exact(enriched).drop("_revenue")


def product_ranking(sales_exact: DataFrame) -> DataFrame:
    """Ranks products by exact revenue within each country (ties share a rank, gaps follow)."""
    ranked = rank_within(sales_exact, ["CountryName"], "_revenue")
    return ranked.select("CountryName", "ProductNo", "ProductName", "total_sales", "total_quantity", "rank")


# ----------------------------------------------------------------------------
# Building from a folder of raw tables


def silver_tables(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> dict[str, DataFrame]:
    """The four cleaned tables built lazily from the raw tables in ``root``."""
    return {
        "dim_countries": dim_countries(load(spark, root, "countries"), run_date),
        "dim_customers": dim_customers(load(spark, root, "customers"), run_date),
        "dim_products": dim_products(load(spark, root, "products"), run_date),
        "fact_transactions": fact_transactions(load(spark, root, "txn_lines"), run_date),
    }


def enriched_from(spark: SparkSession, root: str) -> DataFrame:
    """``fact_enriched`` built lazily from the raw tables in ``root``."""
    t = silver_tables(spark, root)
    return fact_enriched(t["fact_transactions"], t["dim_customers"], t["dim_countries"], t["dim_products"])


def database_location(spark: SparkSession, name: str) -> str:
    """Where a catalog database of these jobs keeps its files (under the shared work folder)."""
    return work_dir(spark, "warehouse", f"{name}.db")


def write_silver(df: DataFrame, name: str, db: str = SILVER_DB) -> DataFrame:
    """Replaces catalog table ``db.name``, partitioned by the run-date stamp, and returns it."""
    spark = df.sparkSession
    qualified = f"{db}.{name}"
    save_table(df, qualified, STAMP_COLUMNS, database_location(spark, db))
    return read_table(spark, qualified)


def write_ranking(df: DataFrame, db: str = SILVER_DB) -> DataFrame:
    """Replaces the rows of ``db.product_ranking`` by column name, creating it if missing."""
    spark = df.sparkSession
    qualified = f"{db}.product_ranking"
    insert_overwrite(df, qualified, location=database_location(spark, db))
    return read_table(spark, qualified)


def dim_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and saves ``silver.dim_countries`` from the raw countries table."""
    return write_silver(dim_countries(load(spark, root, "countries")), "dim_countries")


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and saves ``silver.dim_customers`` from the raw customer export."""
    return write_silver(dim_customers(load(spark, root, "customers")), "dim_customers")


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and saves ``silver.dim_products`` from the raw product catalogue."""
    return write_silver(dim_products(load(spark, root, "products")), "dim_products")


def fact_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and saves ``silver.fact_transactions`` from the raw sales lines."""
    return write_silver(fact_transactions(load(spark, root, "txn_lines")), "fact_transactions")


def fact_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines with customer, country and product attributes (lazy)."""
    return enriched_from(spark, root)


def sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per country and product over all clean lines (lazy)."""
    return product_sales_from(spark, root).drop("_revenue")


def product_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranks products per country and stores the ranking as ``silver.product_ranking``."""
    return write_ranking(product_ranking(product_sales_from(spark, root)))


def store_ranking(ranking: DataFrame, path: str, run_date: dt.date) -> None:
    """Stores the ranking of one run date, replacing only an earlier one of the same date."""
    write_parquet(ranking.withColumn("run_date", F.lit(run_date)), path, ["run_date"], keep_history=True)


def rank_movement(rankings: DataFrame, before: dt.date, now: dt.date) -> DataFrame:
    """Every product of the later ranking with its earlier rank; a positive movement is a rise.

    Unknown countries and unnamed products are matched like any other.
    """
    ranks = [F.max(F.when(F.col("run_date") == d, F.col("rank"))).alias(name) for d, name in ((before, "rank_before"), (now, "rank_now"))]
    both = rankings.where(F.col("run_date").isin(before, now)).groupBy("CountryName", "ProductNo", "ProductName").agg(*ranks)
    return both.where("rank_now is not null").withColumn("movement", F.col("rank_before") - F.col("rank_now"))


def product_rank_movement_job(spark: SparkSession, root: str, before: dt.date = dt.date(2023, 12, 15), now: dt.date = RUN_DATE) -> DataFrame:
    """Ranks the products by what had arrived before each of two dates, stores both rankings and compares them."""
    path = work_dir(spark, "rankings", source_tag(root))
    t = silver_tables(spark, root)
    for run_date in (before, now):
        arrived = load(spark, root, "txn_lines").where(F.unix_micros("arrived_at") < F.unix_date(F.lit(run_date)).cast("long") * 86_400_000_000)
        sales = product_sales_exact(fact_transactions(arrived), t["dim_customers"], t["dim_countries"], t["dim_products"])
        store_ranking(product_ranking(sales), path, run_date)
    return rank_movement(read_parquet(spark, path), before, now)


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with for the silver jobs.

DIM_COUNTRIES_SQL = cleaning.with_base(f"SELECT CountryID, CountryName, {cleaning.STAMP_SQL} FROM dim_countries")
DIM_CUSTOMERS_SQL = cleaning.with_base(
    f"SELECT CustomerNo, FirstName, LastName, Email, CountryID, {cleaning.STAMP_SQL} FROM dim_customers"
)
DIM_PRODUCTS_SQL = cleaning.with_base(f"SELECT ProductNo, ProductName, {cleaning.STAMP_SQL} FROM dim_products")
FACT_TRANSACTIONS_SQL = cleaning.with_base(
    f"SELECT TransactionNo, Date, ProductNo, CustomerNo, Quantity, Price, {cleaning.STAMP_SQL} FROM fact"
)
FACT_ENRICHED_SQL = cleaning.with_base(
    "SELECT TransactionNo, Date, ProductNo, CustomerNo, Quantity, Price, FirstName, LastName, Email, "
    "CountryID, CountryName, ProductName FROM enriched"
)
SALES_BY_PRODUCT_CTE_SQL = """
sales AS (
  SELECT CountryName, ProductNo, ProductName, sum(amount) AS revenue,
    CAST(sum(Quantity) AS BIGINT) AS total_quantity
  FROM enriched GROUP BY CountryName, ProductNo, ProductName
)
"""
SALES_BY_PRODUCT_SQL = cleaning.with_base(
    "SELECT CountryName, ProductNo, ProductName, CAST(revenue AS DOUBLE) AS total_sales, total_quantity FROM sales",
    SALES_BY_PRODUCT_CTE_SQL,
)
PRODUCT_RANKING_CTE_SQL = (
    SALES_BY_PRODUCT_CTE_SQL.strip()
    + """,
ranking AS (
  SELECT CountryName, ProductNo, ProductName, CAST(revenue AS DOUBLE) AS total_sales, total_quantity,
    CAST(rank() OVER (PARTITION BY CountryName ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM sales
)
"""
)
PRODUCT_RANKING_SQL = cleaning.with_base("SELECT * FROM ranking", PRODUCT_RANKING_CTE_SQL)

_RANKS_ON_SQL = """
(SELECT CountryName, ProductNo, ProductName, CAST(rank() OVER (PARTITION BY CountryName ORDER BY sum(amount) DESC) AS INTEGER) AS rank
 FROM enriched_arrivals WHERE timezone('UTC', arrived_at) < TIMESTAMP '{}' GROUP BY CountryName, ProductNo, ProductName)
"""
PRODUCT_RANK_MOVEMENT_SQL = cleaning.with_base(
    f"""
SELECT n.CountryName, n.ProductNo, n.ProductName, b.rank AS rank_before, n.rank AS rank_now, b.rank - n.rank AS movement
FROM {_RANKS_ON_SQL.format("2024-01-15")} n LEFT JOIN {_RANKS_ON_SQL.format("2023-12-15")} b
ON n.CountryName IS NOT DISTINCT FROM b.CountryName AND n.ProductNo = b.ProductNo AND n.ProductName IS NOT DISTINCT FROM b.ProductName
""",
    """
enriched_arrivals AS (
  SELECT k.CountryName, f.ProductNo, p.ProductName, f.amount, f.arrived_at FROM fact f
  LEFT JOIN dim_customers c ON f.CustomerNo = c.CustomerNo LEFT JOIN dim_countries k ON c.CountryID = k.CountryID
  LEFT JOIN dim_products p ON f.ProductNo = p.ProductNo
)
""",
)
