"""The cleaning rules of the sales fact, shared by batch and streaming jobs.

A raw line is clean when its three keys are present and its Quantity and
Price read as numbers that are strictly positive; Quantity is truncated
toward zero and must fit a 32-bit int, Price must be finite. A rejected
line carries the first rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions import read_price, read_quantity

RAW_COLUMNS = ["TransactionNo", "Date", "ProductNo", "CustomerNo", "Quantity", "Price", "arrived_at"]
FACT_COLUMNS = ["TransactionNo", "Date", "ProductNo", "CustomerNo", "Quantity", "Price"]

# Rejection reasons, in the order the rules are checked.
REASONS = ["missing_key", "bad_quantity", "bad_price", "quantity_not_positive", "price_not_positive"]


def rejection_reason(quantity: Column, price: Column) -> Column:
    """The first failing rule of a line, NULL for a clean line."""
    missing_key = F.col("TransactionNo").isNull() | F.col("CustomerNo").isNull() | F.col("ProductNo").isNull()
    return (
        F.when(missing_key, F.lit(REASONS[0]))
        .when(quantity.isNull(), F.lit(REASONS[1]))
        .when(price.isNull(), F.lit(REASONS[2]))
        .when(quantity <= 0, F.lit(REASONS[3]))
        .when(price <= 0, F.lit(REASONS[4]))
    )


def is_clean(quantity: Column, price: Column) -> Column:
    """True for a clean line (the same rows as ``rejection_reason`` NULL); NULL counts as false."""
    keys = F.col("TransactionNo").isNotNull() & F.col("CustomerNo").isNotNull() & F.col("ProductNo").isNotNull()
    return keys & F.coalesce((quantity > 0) & (price > 0), F.lit(False))


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``_quantity`` (int), ``_price`` (double) and ``reason`` to raw lines."""
    typed = lines.withColumns({"_quantity": read_quantity("Quantity"), "_price": read_price("Price")})
    return typed.withColumn("reason", rejection_reason(F.col("_quantity"), F.col("_price")))


def clean_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The clean lines with typed Quantity and Price; other raw columns named in ``keep`` ride along."""
    keep = keep or []
    typed = lines.withColumns({"_quantity": read_quantity("Quantity"), "_price": read_price("Price")})
    return (
        typed.where(is_clean(F.col("_quantity"), F.col("_price")))
        .select(
            "TransactionNo",
            "Date",
            "ProductNo",
            "CustomerNo",
            F.col("_quantity").alias("Quantity"),
            F.col("_price").alias("Price"),
            *keep,
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every raw line failing a rule, its raw columns unchanged, plus ``reason``.

    The filter is the negation of the simple clean-line test, so the parsed
    numbers are not inlined into a nested rule expression.
    """
    typed = lines.withColumns({"_quantity": read_quantity("Quantity"), "_price": read_price("Price")})
    failing = typed.where(~is_clean(F.col("_quantity"), F.col("_price")))
    return failing.withColumn("reason", rejection_reason(F.col("_quantity"), F.col("_price"))).select(*RAW_COLUMNS, "reason")


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with for the same rules, over views named like the raw
# tables. ``with_base`` prefixes a query with CTEs for the classified lines,
# the clean fact (with its strictly parsed ``sale_date``), the three cleaned
# dimensions and the enriched fact. Tests compare the Spark jobs with it.

BASE_CTES_SQL = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(Quantity, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS qd,
    CASE WHEN regexp_matches(Price, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(regexp_replace(Price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pd
  FROM txn_lines
),
valued AS (
  SELECT *,
    CASE WHEN qd IS NOT NULL AND isfinite(qd) AND qd > -2147483649 AND qd < 2147483648
         THEN CAST(trunc(qd) AS INTEGER) END AS q,
    CASE WHEN pd IS NOT NULL AND isfinite(pd) THEN pd END AS p
  FROM typed
),
classified AS (
  SELECT *,
    CASE WHEN TransactionNo IS NULL OR CustomerNo IS NULL OR ProductNo IS NULL THEN 'missing_key'
         WHEN q IS NULL THEN 'bad_quantity'
         WHEN p IS NULL THEN 'bad_price'
         WHEN q <= 0 THEN 'quantity_not_positive'
         WHEN p <= 0 THEN 'price_not_positive' END AS reason
  FROM valued
),
fact AS (
  SELECT TransactionNo, Date, ProductNo, CustomerNo, q AS Quantity, p AS Price, arrived_at,
    CASE WHEN regexp_matches(Date, '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN CAST(TRY_STRPTIME(Date, '%m/%d/%Y') AS DATE) END AS sale_date,
    CAST(q AS DECIMAL(10,0)) * CAST(p AS DECIMAL(27,8)) AS amount
  FROM classified WHERE reason IS NULL
),
dim_countries AS (
  SELECT CountryID, min(CountryName) AS CountryName FROM countries
  WHERE CountryID IS NOT NULL AND CountryName IS NOT NULL GROUP BY CountryID
),
dim_products AS (
  SELECT ProductNo, min(ProductName) AS ProductName FROM products
  WHERE ProductNo IS NOT NULL AND ProductName IS NOT NULL GROUP BY ProductNo
),
dim_customers AS (
  SELECT CustomerNo, FirstName, LastName, Email, CountryID FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerNo ORDER BY updated_at DESC NULLS LAST,
      FirstName ASC NULLS LAST, LastName ASC NULLS LAST, Email ASC NULLS LAST, CountryID ASC NULLS LAST) AS rn
    FROM customers WHERE CustomerNo IS NOT NULL AND Email IS NOT NULL) WHERE rn = 1
),
enriched AS (
  SELECT f.TransactionNo, f.Date, f.ProductNo, f.CustomerNo, f.Quantity, f.Price,
    c.FirstName, c.LastName, c.Email, c.CountryID, k.CountryName, p.ProductName, f.sale_date, f.amount
  FROM fact f LEFT JOIN dim_customers c ON f.CustomerNo = c.CustomerNo
  LEFT JOIN dim_countries k ON c.CountryID = k.CountryID
  LEFT JOIN dim_products p ON f.ProductNo = p.ProductNo
)
"""


def with_base(select_sql: str, extra_ctes: str = "") -> str:
    """A DuckDB query: the shared CTEs, optional extra CTEs, then ``select_sql``."""
    extra = f",\n{extra_ctes.strip()}" if extra_ctes.strip() else ""
    return f"WITH {BASE_CTES_SQL.strip()}{extra}\n{select_sql.strip()}"


# Stamp columns of the silver tables: the run date 2024-01-15.
STAMP_SQL = "CAST(2024 AS INTEGER) AS year, CAST(1 AS INTEGER) AS month, CAST(15 AS INTEGER) AS day"
