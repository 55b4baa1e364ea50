"""Data quality: quarantine, per-rule drop counts, orphans, duplicates, anomalies, reconciliation
and feed monitoring.

All checks are aggregations with map-side combining or joins against tables
that hold one row per key; hot keys on the big side (one wholesale customer)
are reduced before any shuffle that would gather them.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from saleslake.functions import parse_mdy, revenue, utc_date
from saleslake.operators import enrich, gathered, paginate, spread_join
from saleslake.plans import cleaning, gold, lakehouse, silver
from saleslake.plans.tables import load
from saleslake.session import ship_package, work_dir
from saleslake.sources import read_parquet, read_table, write_parquet


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Writes every rejected raw line with its reason to a Parquet dataset and returns it."""
    write_parquet(cleaning.rejected_lines(lines), path)
    return read_parquet(lines.sparkSession, path)


def _dimension_rules(df: DataFrame, feed: str, key: str, required: str) -> DataFrame:
    """Rows removed per rule for one dimension feed: missing key, missing field, duplicate key."""
    valid = F.col(key).isNotNull() & F.col(required).isNotNull()
    counts = df.agg(
        F.count(F.when(F.col(key).isNull(), 1)).alias("missing_key"),
        F.count(F.when(F.col(key).isNotNull() & F.col(required).isNull(), 1)).alias("missing_required"),
        (F.count(F.when(valid, 1)) - F.count_distinct(F.when(valid, F.col(key)))).alias("duplicate_key"),
    )
    return counts.select(
        F.lit(feed).alias("feed"),
        F.explode(
            F.array(
                *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in ("missing_key", "missing_required", "duplicate_key")]
            )
        ).alias("r"),
    ).select("feed", "r.rule", "r.rows")


def quality_report(lines: DataFrame, customers: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule of each raw feed, zero counts included."""
    reasons = cleaning.classify(lines).agg(
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in cleaning.REASONS]
    )
    txn = reasons.select(
        F.lit("txn_lines").alias("feed"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in cleaning.REASONS])).alias("r"),
    ).select("feed", "r.rule", "r.rows")
    parts = [
        txn,
        _dimension_rules(customers, "customers", "CustomerNo", "Email"),
        _dimension_rules(products, "products", "ProductNo", "ProductName"),
        _dimension_rules(countries, "countries", "CountryID", "CountryName"),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_lines(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines whose customer or product has no row in the cleaned dimensions."""
    cust = customers.select("CustomerNo", F.lit(True).alias("_has_customer"))
    prod = products.select("ProductNo", F.lit(True).alias("_has_product"))
    joined = enrich(fact.select(*cleaning.FACT_COLUMNS), [(cust, "CustomerNo"), (prod, "ProductNo")])
    flagged = joined.withColumns(
        {"missing_customer": F.col("_has_customer").isNull(), "missing_product": F.col("_has_product").isNull()}
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_product")).select(
        "TransactionNo", "ProductNo", "CustomerNo", "Quantity", "Price", "missing_customer", "missing_product"
    )


LINE_IDENTITY = ["TransactionNo", "Date", "ProductNo", "CustomerNo", "Quantity", "Price"]


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Raw lines delivered more than once (exact text, NULL equal to NULL), with first and last arrival."""
    return (
        gathered(lines, LINE_IDENTITY)
        .groupBy(*LINE_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def price_anomalies(fact: DataFrame, factor: float = 10.0) -> DataFrame:
    """Clean lines priced above ``factor`` times their product's lower median price.

    The lower median is ``percentile_disc(0.5)``: the smallest price with at
    least half of the product's lines at or below it. It aggregates partially
    (a map of distinct prices to counts), so a hot product is combined in
    every task; the per-product medians are then joined back on the product.
    """
    medians = fact.groupBy("ProductNo").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY Price)").alias("median_price")
    )
    return (
        spread_join(fact.select("TransactionNo", "ProductNo", "CustomerNo", "Quantity", "Price"), medians, "ProductNo", "inner")
        .where(F.col("Price") > F.col("median_price") * F.lit(factor))
        .select("TransactionNo", "ProductNo", "CustomerNo", "Quantity", "Price", "median_price")
    )


def _check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    sides = left.select(F.lit("left").alias("side"), F.col("v").cast("double").alias("v")).unionByName(
        right.select(F.lit("right").alias("side"), F.col("v").cast("double").alias("v"))
    )
    return sides.agg(
        F.lit(name).alias("check"),
        F.max(F.when(F.col("side") == "left", F.col("v"))).alias("left"),
        F.max(F.when(F.col("side") == "right", F.col("v"))).alias("right"),
    )


def revenue_reconciliation(spark: SparkSession, silver_db: str = silver.SILVER_DB, gold_db: str = gold.GOLD_DB) -> DataFrame:
    """Checks that the stored silver tables and marts agree on row counts, revenue and units (1e-9 relative).

    It reads what readers of the tables get, so a stale or damaged mart shows.
    """
    fact, customers, countries, products, ranking = (
        read_table(spark, f"{silver_db}.{n}") for n in ("fact_transactions", "dim_customers", "dim_countries", "dim_products", "product_ranking")
    )
    yearly, monthly, lifetime = (read_table(spark, f"{gold_db}.{n}") for n in ("gold_sales_country_year", "gold_monthly_sales", "gold_customer_lifetime_value"))
    enriched = silver.fact_enriched(fact, customers, countries, products)

    sales = F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("v")
    total = fact.agg(revenue()["value"].alias("v"))
    year_sales = yearly.agg(sales)
    unknown = lifetime.select("total_sales").unionByName(yearly.select((-F.col("total_sales")).alias("total_sales"))).agg(sales)
    rows = F.count(F.lit(1)).alias("v")
    checks = [
        _check("enriched_rows", enriched.agg(rows), fact.agg(rows)),
        _check("ranking_revenue", ranking.agg(sales), total),
        _check("lifetime_revenue", lifetime.agg(sales), total),
        _check("monthly_vs_yearly", monthly.agg(sales), year_sales),
        _check("unknown_country_revenue", unknown, ranking.where("CountryName is null").agg(sales)),
        _check("lifetime_units", lifetime.agg(F.sum("total_quantity").alias("v")), fact.agg(F.sum(F.col("Quantity").cast("bigint")).alias("v"))),
    ]
    out = reduce(DataFrame.unionByName, checks)
    tolerance = F.lit(1e-9) * F.greatest(F.abs("left"), F.abs("right"), F.lit(1.0))
    return out.withColumn("ok", F.coalesce(F.abs(F.col("left") - F.col("right")) <= tolerance, F.lit(False)))


def late_arrivals(lines: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Per UTC arrival day: clean dated lines that landed more than ``max_lag_days`` after the sale."""
    clean = cleaning.clean_lines(lines, keep=["arrived_at"]).withColumn("_sale_date", parse_mdy("Date"))
    lagged = clean.where(F.col("_sale_date").isNotNull()).withColumns(
        {"arrival_date": utc_date("arrived_at")}
    ).withColumn("_lag", F.datediff("arrival_date", "_sale_date"))
    return (
        lagged.where(F.col("_lag") > max_lag_days)
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("late_lines"), F.max("_lag").cast("int").alias("max_lag_days"))
    )


def arrivals_by_day(lines: DataFrame) -> DataFrame:
    """Raw lines, distinct orders and unparseable dates per UTC arrival day."""
    return lines.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("TransactionNo").alias("orders"),
        F.count(F.when(parse_mdy("Date").isNull(), 1)).alias("bad_dates"),
    )


PREVIEW_ORDER = [("arrived_at", True), "TransactionNo", "ProductNo", "Date", "CustomerNo", "Quantity", "Price"]


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently landed raw lines in a stable order, numbered from 1."""
    return paginate(lines.select(*cleaning.RAW_COLUMNS), PREVIEW_ORDER, 1, n).select("position", *cleaning.RAW_COLUMNS)


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC-normalised, lower-cased name with surrounding white space removed."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip())


def conflicting_product_names(products: DataFrame) -> DataFrame:
    """Product codes listed under two or more exact names, and whether the names agree once folded.

    Folding (NFC normalisation, lower case, trimmed white space) runs as an
    Arrow-batched pandas function over distinct (code, name) pairs only.
    """
    pairs = products.where(F.col("ProductNo").isNotNull() & F.col("ProductName").isNotNull()).select(
        "ProductNo", "ProductName"
    ).distinct()
    ship_package(products.sparkSession)
    grouped = pairs.withColumn("_folded", fold_name("ProductName")).groupBy("ProductNo").agg(
        F.array_sort(F.collect_list("ProductName")).alias("names"),
        F.count_distinct("_folded").alias("_forms"),
    )
    return grouped.where(F.size("names") >= 2).select(
        F.col("ProductNo").alias("product_no"), "names", (F.col("_forms") == 1).alias("same_when_folded")
    )


def customers_without_sales(fact: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleaned customers with no clean line, with e-mail and country name.

    The fact is first reduced to its distinct customer numbers (combined in
    every map task), so the anti join never gathers a hot customer's lines.
    """
    buyers = fact.select("CustomerNo").distinct()
    ctry = countries.select("CountryID", F.col("CountryName").alias("country"))
    return (
        customers.join(buyers, "CustomerNo", "left_anti")
        .join(ctry, "CountryID", "left")
        .select(F.col("CustomerNo").alias("customer_no"), F.col("Email").alias("email"), "country")
    )


# ----------------------------------------------------------------------------
# Jobs over a folder of raw tables


def rejected_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantines the rejected raw lines under the work folder and returns them."""
    return quarantine(load(spark, root, "txn_lines"), work_dir(spark, "quarantine", "txn_lines"))


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop counts per feed and rule."""
    return quality_report(*(load(spark, root, t) for t in ("txn_lines", "customers", "products", "countries")))


def orphan_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines with an unknown customer or product."""
    t = silver.silver_tables(spark, root)
    return orphan_lines(t["fact_transactions"], t["dim_customers"], t["dim_products"])


def duplicate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines delivered more than once."""
    return duplicate_lines(load(spark, root, "txn_lines"))


def price_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines priced over ten times their product's median."""
    return price_anomalies(silver.silver_tables(spark, root)["fact_transactions"])


def revenue_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the silver tables and marts of a folder of raw tables, then checks that they agree."""
    for job in (silver.dim_countries_job, silver.dim_customers_job, silver.dim_products_job, silver.fact_transactions_job, silver.product_ranking_job):
        job(spark, root)
    lakehouse.gold_build(spark)
    return revenue_reconciliation(spark)


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Late clean lines per arrival day."""
    return late_arrivals(load(spark, root, "txn_lines"))


def arrivals_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed volume per arrival day."""
    return arrivals_by_day(load(spark, root, "txn_lines"))


def preview_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently landed raw lines."""
    return preview_rows(load(spark, root, "txn_lines"))


def conflicting_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Product codes with conflicting names."""
    return conflicting_product_names(load(spark, root, "products"))


def customers_without_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers who bought nothing."""
    t = silver.silver_tables(spark, root)
    return customers_without_sales(t["fact_transactions"], t["dim_customers"], t["dim_countries"])


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with

REJECTED_LINES_SQL = cleaning.with_base(
    "SELECT TransactionNo, Date, ProductNo, CustomerNo, Quantity, Price, arrived_at, reason FROM classified WHERE reason IS NOT NULL"
)
QUALITY_REPORT_SQL = cleaning.with_base(
    """
SELECT 'txn_lines' AS feed, r.rule, CAST(count(c.reason) AS BIGINT) AS rows
FROM (VALUES ('missing_key'), ('bad_quantity'), ('bad_price'), ('quantity_not_positive'), ('price_not_positive')) r(rule)
LEFT JOIN classified c ON c.reason = r.rule GROUP BY r.rule
UNION ALL
SELECT 'customers', 'missing_key', count(*) FILTER (WHERE CustomerNo IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'missing_required', count(*) FILTER (WHERE CustomerNo IS NOT NULL AND Email IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'duplicate_key', count(*) - count(DISTINCT CustomerNo) FROM customers WHERE CustomerNo IS NOT NULL AND Email IS NOT NULL
UNION ALL
SELECT 'products', 'missing_key', count(*) FILTER (WHERE ProductNo IS NULL) FROM products
UNION ALL
SELECT 'products', 'missing_required', count(*) FILTER (WHERE ProductNo IS NOT NULL AND ProductName IS NULL) FROM products
UNION ALL
SELECT 'products', 'duplicate_key', count(*) - count(DISTINCT ProductNo) FROM products WHERE ProductNo IS NOT NULL AND ProductName IS NOT NULL
UNION ALL
SELECT 'countries', 'missing_key', count(*) FILTER (WHERE CountryID IS NULL) FROM countries
UNION ALL
SELECT 'countries', 'missing_required', count(*) FILTER (WHERE CountryID IS NOT NULL AND CountryName IS NULL) FROM countries
UNION ALL
SELECT 'countries', 'duplicate_key', count(*) - count(DISTINCT CountryID) FROM countries WHERE CountryID IS NOT NULL AND CountryName IS NOT NULL
"""
)
ORPHAN_LINES_SQL = cleaning.with_base(
    """
SELECT f.TransactionNo, f.ProductNo, f.CustomerNo, f.Quantity, f.Price,
  c.CustomerNo IS NULL AS missing_customer, p.ProductNo IS NULL AS missing_product
FROM fact f LEFT JOIN dim_customers c ON f.CustomerNo = c.CustomerNo LEFT JOIN dim_products p ON f.ProductNo = p.ProductNo
WHERE c.CustomerNo IS NULL OR p.ProductNo IS NULL
"""
)
DUPLICATE_LINES_SQL = """
SELECT TransactionNo, Date, ProductNo, CustomerNo, Quantity, Price, count(*) AS copies,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM txn_lines GROUP BY ALL HAVING count(*) >= 2
"""
PRICE_ANOMALIES_SQL = cleaning.with_base(
    """
SELECT f.TransactionNo, f.ProductNo, f.CustomerNo, f.Quantity, f.Price, m.median_price
FROM fact f JOIN (SELECT ProductNo, quantile_disc(Price, 0.5) AS median_price FROM fact GROUP BY ProductNo) m
  ON f.ProductNo = m.ProductNo
WHERE f.Price > 10 * m.median_price
"""
)
LATE_ARRIVALS_SQL = cleaning.with_base(
    """
SELECT arrival_date, count(*) AS late_lines, CAST(max(lag) AS INTEGER) AS max_lag_days FROM (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
    date_diff('day', sale_date, CAST(timezone('UTC', arrived_at) AS DATE)) AS lag
  FROM fact WHERE sale_date IS NOT NULL)
WHERE lag > 2 GROUP BY arrival_date
"""
)
ARRIVALS_BY_DAY_SQL = r"""
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS lines,
  count(DISTINCT TransactionNo) AS orders,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(Date, '^\d{1,2}/\d{1,2}/\d{4}$')
                   AND TRY_STRPTIME(Date, '%m/%d/%Y') IS NOT NULL, false)) AS bad_dates
FROM txn_lines GROUP BY 1
"""
PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arrived_at DESC, TransactionNo, ProductNo, Date, CustomerNo, Quantity, Price) AS INTEGER) AS position,
  TransactionNo, Date, ProductNo, CustomerNo, Quantity, Price, arrived_at
FROM txn_lines ORDER BY position LIMIT 5
"""
CONFLICTING_PRODUCT_NAMES_SQL = """
SELECT ProductNo AS product_no, list_sort(list(ProductName)) AS names,
  count(DISTINCT trim(lower(nfc_normalize(ProductName)))) = 1 AS same_when_folded
FROM (SELECT DISTINCT ProductNo, ProductName FROM products WHERE ProductNo IS NOT NULL AND ProductName IS NOT NULL)
GROUP BY ProductNo HAVING count(*) >= 2
"""
CUSTOMERS_WITHOUT_SALES_SQL = cleaning.with_base(
    """
SELECT c.CustomerNo AS customer_no, c.Email AS email, k.CountryName AS country
FROM dim_customers c LEFT JOIN dim_countries k ON c.CountryID = k.CountryID
WHERE c.CustomerNo NOT IN (SELECT CustomerNo FROM fact)
"""
)
