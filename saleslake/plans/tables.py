"""Input tables and the declared schemas of the retail feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

RUN_DATE = dt.date(2024, 1, 15)

TXN_SCHEMA = StructType(
    [
        StructField("TransactionNo", StringType()),
        StructField("Date", StringType()),
        StructField("ProductNo", StringType()),
        StructField("CustomerNo", StringType()),
        StructField("Quantity", StringType()),
        StructField("Price", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)
PRODUCTS_SCHEMA = StructType([StructField("ProductNo", StringType()), StructField("ProductName", StringType())])
CUSTOMERS_SCHEMA = StructType(
    [
        StructField("CustomerNo", StringType()),
        StructField("FirstName", StringType()),
        StructField("LastName", StringType()),
        StructField("Email", StringType()),
        StructField("CountryID", IntegerType()),
        StructField("updated_at", TimestampType()),
    ]
)
COUNTRIES_SCHEMA = StructType([StructField("CountryID", IntegerType()), StructField("CountryName", StringType())])

# The four retail feeds: declared schema and CSV separator of each.
FEEDS = {
    "txn_lines": (TXN_SCHEMA, ","),
    "products": (PRODUCTS_SCHEMA, ","),
    "customers": (CUSTOMERS_SCHEMA, ";"),
    "countries": (COUNTRIES_SCHEMA, ";"),
}


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def retail(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw retail tables of a folder, by feed name."""
    return {name: load(spark, root, name) for name in FEEDS}
