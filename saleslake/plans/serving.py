"""Serving: stable pages of the marts, chart datasets, JSON export and JDBC publishing.

Pages use a total order (the page keys end in a unique key) with PostgreSQL
NULL placement, so consecutive pages are disjoint and together cover the
mart. A page is planned as a top-N per partition, so its cost grows with
``page * size``, not with the mart.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import number_rows, paginate
from saleslake.plans import cleaning, gold, silver
from saleslake.session import work_dir
from saleslake.sources import key_ranges, read_jdbc, read_lines, read_parquet, read_table, to_json_records, write_jdbc, write_parquet

TOP_PRODUCTS_ORDER = ["rank", "country", "product_no"]
MONTHLY_ORDER = ["year", "month", "country"]
LIFETIME_ORDER = [("total_sales", True), "customer_no"]


def top_products_page(top: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the top-products mart ordered by rank, country, product."""
    return paginate(top, TOP_PRODUCTS_ORDER, page, size)


def monthly_sales_page(monthly: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of monthly sales ordered by year, month, country; the country is then dropped.

    Rows are not added together, so a month appears once per country.
    """
    return paginate(monthly, MONTHLY_ORDER, page, size).select("position", "year", "month", "total_sales", "total_quantity")


def customer_lifetime_page(lifetime: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of customers by lifetime revenue, highest first, then customer number."""
    return paginate(lifetime, LIFETIME_ORDER, page, size)


def chart_top_products(top: DataFrame, size: int = 20) -> DataFrame:
    """Bar data: product name and revenue of the first ``size`` top-products rows."""
    return top_products_page(top, 1, size).select("position", "product_name", "total_sales")


def chart_monthly_sales(monthly: DataFrame, size: int = 50) -> DataFrame:
    """Line data: month and revenue of the first ``size`` monthly page rows (no year)."""
    return monthly_sales_page(monthly, 1, size).select("position", "month", "total_sales")


def chart_customer_value(lifetime: DataFrame, size: int = 20) -> DataFrame:
    """Bar data: the ``size`` customers with the highest lifetime revenue."""
    return customer_lifetime_page(lifetime, 1, size).select("position", "customer_no", "total_sales")


def export_json(mart: DataFrame, path: str, key: str) -> DataFrame:
    """Writes the mart as JSON lines (NULL members written out) and returns (key, json) read back."""
    records = to_json_records(mart)
    records.select("json").write.mode("overwrite").text(path)
    lines = read_lines(mart.sparkSession, path).withColumnRenamed("value", "json")
    key_type = mart.schema[key].dataType.simpleString()
    return lines.select(F.from_json("json", f"{key} {key_type}")[key].alias(key), "json")


def jdbc_roundtrip(
    mart: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, key: str | None = None, parts: int = 8
) -> DataFrame:
    """Drops, recreates and loads ``table`` from the mart over JDBC, then reads it back.

    With a text column as ``key`` it is read in ``parts`` ranges at once.
    """
    write_jdbc(mart, url, table, properties)
    back = read_jdbc(mart.sparkSession, url, table, properties, key_ranges(mart, key, parts) if key else None)
    # Databases may report a type of their own (e.g. a CLOB for text); restore the mart's types by name.
    by_lower = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in mart.schema.fields])


def publish_marts(marts: Mapping[str, DataFrame], url: str, keys: Mapping[str, str], properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replaces the database table of each mart and reports rows, revenue and units read back from it.

    ``keys`` names the text column by which a large mart is read in ranges.
    """
    reports = []
    for name, mart in marts.items():
        back = jdbc_roundtrip(mart, url, name, properties, keys.get(name))
        reports.append(
            back.agg(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity")).select(
                F.lit(name).alias("mart"), "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


# Endpoint: its mart, the order of its pages and the columns that it leaves out.
ENDPOINTS = {
    "top-products": ("gold_top_products", TOP_PRODUCTS_ORDER, []),
    "monthly-sales": ("gold_monthly_sales", MONTHLY_ORDER, ["country"]),
    "customer-lifetime": ("gold_customer_lifetime_value", LIFETIME_ORDER, []),
}


def write_pages(spark: SparkSession, path: str, size: int = 10, db: str = gold.GOLD_DB) -> DataFrame:
    """Writes every page of every endpoint from the stored marts in ``db``, replacing earlier pages at ``path``.

    One row per mart row: endpoint, page, position in the page, the row's
    totals and its record as a JSON object.
    """
    pages = []
    for endpoint, (mart, order, hidden) in ENDPOINTS.items():
        stored = read_table(spark, f"{db}.{mart}")
        shown = [c for c in stored.columns if c not in hidden]
        record = F.to_json(F.struct(*shown), {"ignoreNullFields": "false"})
        at = F.col("_place") - 1
        pages.append(
            number_rows(stored, order, "_place").select(
                F.lit(endpoint).alias("endpoint"),
                (F.floor(at / size) + 1).cast("int").alias("page"),
                (at % size + 1).cast("int").alias("position"),
                "total_sales",
                "total_quantity",
                record.alias("record"),
            )
        )
    write_parquet(reduce(DataFrame.unionByName, pages), path)
    return read_parquet(spark, path)


def jdbc_url(spark: SparkSession) -> str:
    """The JDBC URL for published marts: ``saleslake.jdbc.url``, or an in-process Derby database locally."""
    configured = spark.conf.get("saleslake.jdbc.url", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set saleslake.jdbc.url to the database that receives the marts")
    return f"jdbc:derby:{work_dir(spark, 'derby', 'marts').removeprefix('file:')};create=true"


# ----------------------------------------------------------------------------
# Jobs over a folder of raw tables


def top_products_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 (size 10) of the top-products mart."""
    return top_products_page(gold.top_products_lazy(spark, root))


def monthly_sales_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 (size 10) of the monthly-sales mart, country dropped."""
    return monthly_sales_page(gold.monthly_sales_lazy(spark, root))


def customer_lifetime_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 (size 10) of customers by lifetime revenue."""
    return customer_lifetime_page(gold.customer_lifetime_value_lazy(spark, root))


def chart_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The top-products bar chart dataset."""
    return chart_top_products(gold.top_products_lazy(spark, root))


def chart_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly-sales line chart dataset."""
    return chart_monthly_sales(gold.monthly_sales_lazy(spark, root))


def chart_customer_value_job(spark: SparkSession, root: str) -> DataFrame:
    """The customer-value bar chart dataset."""
    return chart_customer_value(gold.customer_lifetime_value_lazy(spark, root))


def export_mart_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Exports the customer-lifetime mart as JSON lines under the work folder and reads them back."""
    path = work_dir(spark, "export", "gold_customer_lifetime_value")
    return export_json(gold.customer_lifetime_value_lazy(spark, root), path, "customer_no")


def publish_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishes all four marts to the serving database."""
    t = silver.silver_tables(spark, root)
    marts = {
        "gold_top_products": gold.top_products_lazy(spark, root),
        "gold_sales_country_year": gold.sales_country_year(t["fact_transactions"], t["dim_customers"], t["dim_countries"]),
        "gold_monthly_sales": gold.monthly_sales_lazy(spark, root),
        "gold_customer_lifetime_value": gold.customer_lifetime_value_lazy(spark, root),
    }
    return publish_marts(marts, jdbc_url(spark), {"gold_customer_lifetime_value": "customer_no"})


def mart_jdbc_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the customer-lifetime mart over JDBC (replacing the table) and reads it back."""
    mart = gold.customer_lifetime_value_lazy(spark, root)
    return jdbc_roundtrip(mart, jdbc_url(spark), "gold_customer_lifetime_value", key="customer_no")


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with


def _page_sql(source_ctes: str, source: str, order: str, columns: str, size: int) -> str:
    return cleaning.with_base(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {columns} "
        f"FROM {source} ORDER BY {order} LIMIT {size}",
        source_ctes,
    )


_TOP_ORDER_SQL = "rank ASC NULLS LAST, country ASC NULLS LAST, product_no ASC NULLS LAST"
_MONTH_ORDER_SQL = "year ASC NULLS LAST, month ASC NULLS LAST, country ASC NULLS LAST"
_LIFE_ORDER_SQL = "total_sales DESC NULLS FIRST, customer_no ASC NULLS LAST"
_TOP_CTE_SQL = (
    silver.PRODUCT_RANKING_CTE_SQL.strip()
    + """,
top AS (
  SELECT CountryName AS country, ProductNo AS product_no, ProductName AS product_name, total_sales,
    total_quantity, rank FROM ranking WHERE rank <= 5
)
"""
)

TOP_PRODUCTS_PAGE_SQL = _page_sql(
    _TOP_CTE_SQL, "top", _TOP_ORDER_SQL, "country, product_no, product_name, total_sales, total_quantity, rank", 10
)
MONTHLY_SALES_PAGE_SQL = _page_sql(
    gold.MONTHLY_SALES_CTE_SQL, "monthly", _MONTH_ORDER_SQL, "year, month, total_sales, total_quantity", 10
)
CUSTOMER_LIFETIME_PAGE_SQL = _page_sql(
    gold.LIFETIME_CTE_SQL, "lifetime", _LIFE_ORDER_SQL, "customer_no, total_orders, total_quantity, total_sales", 10
)
CHART_TOP_PRODUCTS_SQL = _page_sql(_TOP_CTE_SQL, "top", _TOP_ORDER_SQL, "product_name, total_sales", 20)
CHART_MONTHLY_SALES_SQL = _page_sql(gold.MONTHLY_SALES_CTE_SQL, "monthly", _MONTH_ORDER_SQL, "month, total_sales", 50)
CHART_CUSTOMER_VALUE_SQL = _page_sql(gold.LIFETIME_CTE_SQL, "lifetime", _LIFE_ORDER_SQL, "customer_no, total_sales", 20)
MART_JDBC_ROUNDTRIP_SQL = gold.CUSTOMER_LIFETIME_VALUE_SQL
PUBLISH_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS rows, sum(total_sales) AS total_sales, CAST(sum(total_quantity) AS BIGINT) AS total_quantity FROM ({sql})"
    for name, sql in {
        "gold_top_products": gold.TOP_PRODUCTS_SQL,
        "gold_sales_country_year": gold.SALES_COUNTRY_YEAR_SQL,
        "gold_monthly_sales": gold.MONTHLY_SALES_SQL,
        "gold_customer_lifetime_value": gold.CUSTOMER_LIFETIME_VALUE_SQL,
    }.items()
)
