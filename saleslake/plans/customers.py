"""Customer master data: type-2 history, upserts of changed records, identity resolution.

* History: the versioned export becomes validity intervals; a row opens a
  version only when an attribute changes. Neighbouring rows come from a
  range-partitioned pass, so a customer with a long history is not one task.
* Upsert: a batch of changed records is merged into the customer table by
  keeping, per customer, the latest record of target and batch together. The
  merge is a single partially aggregated ``min(struct(...))`` per key, so it
  is idempotent (applying a batch twice changes nothing) and never gathers a
  hot key into one task.
* Identity resolution: connected components of the customers that share an
  address, in a number of rounds that grows with the logarithm of a chain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import parse_mdy
from saleslake.operators import pick_first, spread_join
from saleslake.operators.components import connected_components
from saleslake.operators.sequence import with_neighbours
from saleslake.plans import cleaning
from saleslake.plans.tables import load
from saleslake.session import checkpoint_root
from saleslake.sources import insert_overwrite, read_table, save_table

ATTRIBUTES = ["FirstName", "LastName", "Email", "CountryID"]
RECORD_COLUMNS = ["CustomerNo", *ATTRIBUTES, "updated_at"]


def versioned_rows(customers: DataFrame) -> DataFrame:
    """Rows with a customer number and an export time, identical rows counted once."""
    return customers.where(F.col("CustomerNo").isNotNull() & F.col("updated_at").isNotNull()).select(*RECORD_COLUMNS).dropDuplicates()


def customer_versions(customers: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per version: attributes, valid_from, valid_to (next version's start) and is_first.

    Rows of a customer are ordered by export time, then attributes (NULLs
    last); a row opens a version unless all four attributes equal the
    previous row's (NULL equal to NULL). Previous and next rows come from
    ``with_neighbours``, so one customer with a very long history is spread
    over many tasks instead of one.
    """
    rows = versioned_rows(customers)
    order = [F.col("updated_at").asc()] + [F.col(c).asc_nulls_last() for c in ATTRIBUTES]
    nb = with_neighbours(rows, ["CustomerNo"], order, ATTRIBUTES, partitions)
    same = F.col("has_prev")
    for c in ATTRIBUTES:
        same = same & F.col(f"prev_{c}").eqNullSafe(F.col(c))
    versions = nb.where(~same).select("CustomerNo", *ATTRIBUTES, F.col("updated_at").alias("valid_from"))
    vorder = [F.col("valid_from").asc()] + [F.col(c).asc_nulls_last() for c in ATTRIBUTES]
    bounded = with_neighbours(versions, ["CustomerNo"], vorder, ["valid_from"], partitions)
    return bounded.select("CustomerNo", *ATTRIBUTES, "valid_from", F.col("next_valid_from").alias("valid_to"), (~F.col("has_prev")).alias("is_first"))


def history_scd2(customers: DataFrame, partitions: int | None = None) -> DataFrame:
    """The type-2 history: the versions, with is_current for the last of each customer."""
    return customer_versions(customers, partitions).drop("is_first").withColumn("is_current", F.col("valid_to").isNull())


def fact_at_sale_date(fact: DataFrame, versions: DataFrame, countries: DataFrame) -> DataFrame:
    """Every fact line once, with the customer details valid on its sale date.

    ``versions`` come from ``customer_versions``; those of one customer divide
    all time between them. A version counts if it began before the end of the
    sale date (UTC); sales before the first version get the first, lines without
    a sale date the current one. Customers without versions give NULLs.
    """
    day = 86_400_000_000
    lines = fact.select(*cleaning.FACT_COLUMNS).withColumn("_end", (F.unix_date(parse_mdy("Date")) + 1).cast("long") * day)
    places = countries.select("CountryID", "CountryName")
    known = versions.join(places, "CountryID", "left").withColumns({"_known": F.lit(True), "_from": F.unix_micros("valid_from"), "_to": F.unix_micros("valid_to")})
    joined = spread_join(lines, known.drop("valid_from", "valid_to"), "CustomerNo")
    begun = F.col("is_first") | (F.col("_from") < F.col("_end"))
    lasting = F.col("_to").isNull() | (F.col("_to") >= F.col("_end"))
    valid = F.when(F.col("_end").isNull(), F.col("_to").isNull()).otherwise(begun & lasting)
    return joined.where(F.col("_known").isNull() | valid).select(*cleaning.FACT_COLUMNS, *ATTRIBUTES, "CountryName")


LATEST_ORDER = [("updated_at", True)] + [(c, False) for c in ATTRIBUTES]


def latest_per_customer(records: DataFrame) -> DataFrame:
    """Per CustomerNo the latest record: greatest updated_at, ties to the first attributes, NULLs last."""
    return pick_first(records, ["CustomerNo"], LATEST_ORDER, [*ATTRIBUTES, "updated_at"]).select(*RECORD_COLUMNS)


def merge_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target after merging ``batch``: new keys inserted, newer records replace older ones."""
    incoming = batch.where(F.col("CustomerNo").isNotNull() & F.col("updated_at").isNotNull()).select(*RECORD_COLUMNS)
    return latest_per_customer(target.select(*RECORD_COLUMNS).unionByName(incoming))


def upsert_table(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merges ``batch`` into catalog table ``table`` in place and returns the table.

    The merged rows are checkpointed first, which detaches them from the table
    they were computed from, so the table's rows can then be replaced.
    """
    checkpoint_root(spark)
    merged = merge_batch(read_table(spark, table), batch).checkpoint(eager=True)
    insert_overwrite(merged, table)
    return read_table(spark, table)


def email_address(email: Column) -> Column:
    """The linking address: e-mail without surrounding white space, lower case; NULL if empty."""
    a = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(a != "", a)


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Clusters customer numbers linked (transitively) by shared addresses.

    Each customer of an address is linked with its smallest customer number;
    the clusters are the connected components of these links, however long
    their chains are. Returns customer_no, cluster_id (smallest customer number
    of the cluster, code-point order) and cluster_size; a customer without an
    address is alone.
    """
    keyed = customers.where(F.col("CustomerNo").isNotNull())
    holders = keyed.select("CustomerNo", email_address(F.col("Email")).alias("addr")).where(F.col("addr").isNotNull()).distinct()
    first = holders.groupBy("addr").agg(F.min("CustomerNo").alias("first_no"))
    clusters = connected_components(holders.join(first, "addr"), "CustomerNo", "first_no")
    everyone = keyed.select(F.col("CustomerNo").alias("node")).distinct()
    assigned = everyone.join(clusters, "node", "left").select(
        F.col("node").alias("customer_no"), F.coalesce("component", "node").alias("cluster_id")
    )
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("customer_no", "cluster_id", "cluster_size")


# ----------------------------------------------------------------------------
# Jobs over a folder of raw tables

HISTORY_TABLE = "silver.customer_history"


def customer_history_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds the customer history and saves it as ``silver.customer_history``."""
    from saleslake.plans.silver import database_location

    save_table(history_scd2(load(spark, root, "customers")), HISTORY_TABLE, location=database_location(spark, "silver"))
    return read_table(spark, HISTORY_TABLE)


def customer_identity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of customer numbers sharing e-mail addresses."""
    return resolve_identities(load(spark, root, "customers"))


def fact_at_sale_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines with the customer details of their sale date."""
    from saleslake.plans.silver import silver_tables

    t = silver_tables(spark, root)
    return fact_at_sale_date(t["fact_transactions"], customer_versions(load(spark, root, "customers")), t["dim_countries"])


UPSERT_CUTOFF = dt.datetime(2023, 1, 1)


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with

CUSTOMER_HISTORY_SCD2_SQL = """
WITH r AS (SELECT DISTINCT CustomerNo, FirstName, LastName, Email, CountryID, updated_at FROM customers
           WHERE CustomerNo IS NOT NULL AND updated_at IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn,
        lag(FirstName) OVER w AS pf, lag(LastName) OVER w AS pl, lag(Email) OVER w AS pe, lag(CountryID) OVER w AS pc
      FROM r WINDOW w AS (PARTITION BY CustomerNo ORDER BY updated_at, FirstName NULLS LAST, LastName NULLS LAST,
                          Email NULLS LAST, CountryID NULLS LAST)),
v AS (SELECT CustomerNo, FirstName, LastName, Email, CountryID, updated_at AS valid_from FROM o
      WHERE rn = 1 OR NOT (FirstName IS NOT DISTINCT FROM pf AND LastName IS NOT DISTINCT FROM pl
                           AND Email IS NOT DISTINCT FROM pe AND CountryID IS NOT DISTINCT FROM pc))
SELECT *, lead(valid_from) OVER (PARTITION BY CustomerNo ORDER BY valid_from, FirstName NULLS LAST, LastName NULLS LAST,
  Email NULLS LAST, CountryID NULLS LAST) AS valid_to,
  lead(valid_from) OVER (PARTITION BY CustomerNo ORDER BY valid_from, FirstName NULLS LAST, LastName NULLS LAST,
  Email NULLS LAST, CountryID NULLS LAST) IS NULL AS is_current
FROM v
"""
FACT_AT_SALE_DATE_SQL = cleaning.with_base(
    """
SELECT TransactionNo, Date, ProductNo, CustomerNo, Quantity, Price, FirstName, LastName, Email, CountryID, CountryName FROM (
  SELECT f.*, h.FirstName, h.LastName, h.Email, h.CountryID, k.CountryName,
    row_number() OVER (PARTITION BY f.line ORDER BY
      CASE WHEN f.sale_date IS NULL OR timezone('UTC', h.valid_from) < CAST(f.sale_date + INTERVAL 1 DAY AS TIMESTAMP) THEN h.version ELSE -h.version END DESC) AS pick
  FROM (SELECT *, row_number() OVER () AS line FROM fact) f
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY CustomerNo ORDER BY valid_from, FirstName NULLS LAST, LastName NULLS LAST,
    Email NULLS LAST, CountryID NULLS LAST) AS version FROM history) h ON f.CustomerNo = h.CustomerNo
  LEFT JOIN dim_countries k ON h.CountryID = k.CountryID)
WHERE pick = 1
""",
    f"history AS ({CUSTOMER_HISTORY_SCD2_SQL})",
)
CUSTOMER_UPSERT_SQL = """
SELECT CustomerNo, FirstName, LastName, Email, CountryID, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerNo ORDER BY updated_at DESC, FirstName NULLS LAST,
    LastName NULLS LAST, Email NULLS LAST, CountryID NULLS LAST) AS rn
  FROM customers WHERE CustomerNo IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1
"""
CUSTOMER_IDENTITY_RESOLUTION_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT CustomerNo AS c, lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS a FROM customers
  WHERE CustomerNo IS NOT NULL),
edges AS (SELECT * FROM e WHERE a IS NOT NULL AND a <> ''),
links AS (SELECT DISTINCT x.c AS c1, y.c AS c2 FROM edges x JOIN edges y ON x.a = y.a),
reach(c1, c2) AS (SELECT c1, c2 FROM links UNION SELECT r.c1, l.c2 FROM reach r JOIN links l ON r.c2 = l.c1),
everyone AS (SELECT DISTINCT c FROM e),
clusters AS (SELECT everyone.c, coalesce(min(reach.c2), everyone.c) AS cluster_id
             FROM everyone LEFT JOIN reach ON reach.c1 = everyone.c GROUP BY everyone.c)
SELECT c AS customer_no, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""
