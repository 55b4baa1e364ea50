"""Market-basket analysis: product pairs bought together and frequent itemsets.

Orders are the distinct TransactionNo of clean lines and their items the
distinct ProductNo, so repeated lines never add orders.

* Pairs: a pair can only reach ``min_orders`` if both products do, so orders
  are first reduced to products bought in at least ``min_orders`` orders.
  Products are numbered from the most to the least frequent. Each product of
  an order then sends the numbers of the more frequent ones there to one
  place, where its pairs are counted and the rare ones dropped. So no product
  gathers much more than others, a pair travels as one small number, and the
  number of tasks follows the number of pairs.
* Itemsets: Spark's parallel FP-Growth mines the itemsets meeting the
  support threshold without enumerating candidate subsets per order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import gathered, number_rows
from saleslake.plans import cleaning, silver
from saleslake.plans.tables import load


def order_items(fact: DataFrame) -> DataFrame:
    """Distinct (TransactionNo, ProductNo) of clean lines."""
    return gathered(fact.select("TransactionNo", "ProductNo"), ["TransactionNo"]).distinct()


PAIRS_PER_TASK = 2_000_000


def similar_pairs(fact: DataFrame, min_orders: int = 1, min_similarity: float = 0.0) -> DataFrame:
    """Unordered product pairs (product_a < product_b) with the ``orders`` that hold both and their cosine ``similarity``.

    Kept are pairs with at least ``min_orders`` and ``min_similarity``.
    """
    items = order_items(fact)
    counts = items.groupBy("ProductNo").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    products = number_rows(counts, [("n", True), "ProductNo"], "code").withColumn("code", F.col("code").cast("int"))
    numbered = items.join(products, "ProductNo").groupBy("TransactionNo").agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("items"))
    orders = numbered.select("items").where(F.size("items") > 1).checkpoint()
    size = F.size("items").cast("long")
    pairs = orders.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    rarer = (
        orders.select(F.posexplode("items").alias("before", "item"), F.col("items.code").alias("codes"))
        .where("before > 0")
        .select("item.code", "item.n", F.slice("codes", F.lit(1), F.col("before")).alias("others"))
        .repartition(math.ceil(pairs / PAIRS_PER_TASK) or 1, "code")
    )
    counted = rarer.select("code", "n", F.explode("others").alias("other")).groupBy("code", "n", "other").agg(F.count(F.lit(1)).alias("orders"))
    # The other product is in at least as many orders, so this share is never below the similarity.
    kept = counted.where((F.col("orders") >= min_orders) & (F.col("orders") / F.col("n") >= min_similarity))
    others = products.select(F.col("code").alias("other"), F.col("ProductNo").alias("_other"), F.col("n").alias("m"))
    named = kept.join(products.select("code", "ProductNo"), "code").join(others, "other")
    return named.select(
        F.least("ProductNo", "_other").alias("product_a"),
        F.greatest("ProductNo", "_other").alias("product_b"),
        "orders",
        (F.col("orders") / F.sqrt(F.col("n") * F.col("m"))).alias("similarity"),
    ).where(F.col("similarity") >= min_similarity)


def product_pairs(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Unordered product pairs (product_a < product_b) found together in at least ``min_orders`` orders."""
    return similar_pairs(fact, min_orders).select("product_a", "product_b", "orders")


def frequent_itemsets(fact: DataFrame, min_support: float = 0.01, max_size: int = 3) -> DataFrame:
    """Itemsets of 1..``max_size`` products contained in at least ceil(min_support × orders) orders."""
    baskets = order_items(fact).groupBy("TransactionNo").agg(F.collect_list("ProductNo").alias("items"))
    orders = baskets.count()
    needed = min_support_count(orders, min_support)
    # FP-Growth takes a fraction and rounds its product with the order count up;
    # half an order below the exact count keeps that rounding exact.
    fraction = (needed - 0.5) / orders if orders else 1.0
    model = FPGrowth(itemsCol="items", minSupport=max(fraction, 0.0), minConfidence=1.0).fit(baskets)
    found = model.freqItemsets
    return found.where(F.size("items") <= max_size).select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").alias("orders")
    )


def min_support_count(orders: int, min_support: float) -> int:
    """Orders an itemset must be in: ceiling of ``min_support`` × ``orders``, in exact arithmetic."""
    return max(1, math.ceil(Fraction(str(min_support)) * orders))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return silver.fact_transactions(load(spark, root, "txn_lines")).select(*cleaning.FACT_COLUMNS)


def product_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least ten orders."""
    return product_pairs(_fact(spark, root))


def frequent_itemsets_job(spark: SparkSession, root: str) -> DataFrame:
    """Sets of up to three products in at least one percent of orders."""
    return frequent_itemsets(_fact(spark, root))


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with

_ITEMS_CTE_SQL = """
items AS (SELECT DISTINCT TransactionNo, ProductNo FROM fact)
"""
PRODUCT_PAIRS_SQL = cleaning.with_base(
    """
SELECT a.ProductNo AS product_a, b.ProductNo AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.TransactionNo = b.TransactionNo AND a.ProductNo < b.ProductNo
GROUP BY 1, 2 HAVING count(*) >= 10
""",
    _ITEMS_CTE_SQL,
)
FREQUENT_ITEMSETS_SQL = cleaning.with_base(
    """
SELECT [p1] AS items, 1 AS size, count(*) AS orders FROM (SELECT ProductNo AS p1 FROM fi) GROUP BY p1
HAVING count(*) >= (SELECT m FROM support)
UNION ALL
SELECT [a.ProductNo, b.ProductNo], 2, count(*) FROM fi a JOIN fi b ON a.TransactionNo = b.TransactionNo AND a.ProductNo < b.ProductNo
GROUP BY a.ProductNo, b.ProductNo HAVING count(*) >= (SELECT m FROM support)
UNION ALL
SELECT [a.ProductNo, b.ProductNo, c.ProductNo], 3, count(*) FROM fi a
JOIN fi b ON a.TransactionNo = b.TransactionNo AND a.ProductNo < b.ProductNo
JOIN fi c ON a.TransactionNo = c.TransactionNo AND b.ProductNo < c.ProductNo
GROUP BY a.ProductNo, b.ProductNo, c.ProductNo HAVING count(*) >= (SELECT m FROM support)
""",
    _ITEMS_CTE_SQL.strip()
    + """,
support AS (SELECT CAST(ceil(0.01 * count(DISTINCT TransactionNo)) AS BIGINT) AS m FROM items),
fi AS (SELECT * FROM items WHERE ProductNo IN (
  SELECT ProductNo FROM items GROUP BY ProductNo HAVING count(*) >= (SELECT m FROM support)))
""",
)
