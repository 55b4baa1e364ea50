"""Sales analytics over the clean lines: calendar totals, countries, orders, customers, cohorts,
returns, price ranges and month-over-month change.

Each report is a hash aggregate (combined in every map task before its
shuffle) or a join of such aggregates; per-customer and per-month tables are
joined on their keys rather than windowed over unbounded groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import added, parse_mdy, read_price, read_quantity, revenue
from saleslake.operators import sum_above, top_k
from saleslake.operators.sequence import with_neighbours
from saleslake.plans import cleaning, gold, silver
from saleslake.plans.tables import load

AS_OF = dt.date(2024, 1, 1)
NON_MERCHANDISE = ("SHIP", "ADJ")  # shipping and manual adjustments


def _revenue(alias: str = "total_sales") -> F.Column:
    return revenue()["value"].alias(alias)


def _units(alias: str = "total_quantity") -> F.Column:
    return F.sum(F.col("Quantity").cast("bigint")).alias(alias)


def dated(fact: DataFrame) -> DataFrame:
    """Clean lines with ``sale_date`` parsed strictly as M/d/yyyy (NULL when not)."""
    return fact.withColumn("sale_date", parse_mdy("Date"))


def true_monthly_sales(fact: DataFrame) -> DataFrame:
    """Revenue, units and lines per calendar month of the sale date, every country together."""
    d = dated(fact)
    return d.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        _revenue(), _units(), F.count(F.lit(1)).alias("lines")
    )


def sales_by_country(fact: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """All-time revenue, units, orders and buying customers per country (unknown as NULL).

    Lines are summed per (customer, order) before the country lookup; the
    distinct counts are then taken over those much fewer rows.
    """
    per_order = fact.groupBy("CustomerNo", "TransactionNo").agg(
        revenue().alias("_revenue"), F.sum(F.col("Quantity").cast("bigint")).alias("_units")
    )
    joined = per_order.join(silver.customer_country(customers, countries), "CustomerNo", "left")
    return joined.groupBy(F.col("CountryName").alias("country")).agg(
        added("_revenue")["value"].alias("total_sales"),
        F.sum("_units").alias("total_quantity"),
        F.count_distinct("TransactionNo").alias("orders"),
        F.count_distinct("CustomerNo").alias("customers"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order: smallest customer number, earliest valid date, lines, products, units, value."""
    return dated(fact).groupBy("TransactionNo").agg(
        F.min("CustomerNo").alias("customer_no"),
        F.min("sale_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ProductNo").alias("distinct_products"),
        _units("units"),
        _revenue("value"),
    )


def customer_rfm(fact: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with dated lines, as of ``as_of``."""
    d = dated(fact).where(F.col("sale_date").isNotNull())
    agg = d.groupBy(F.col("CustomerNo").alias("customer_no")).agg(
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("TransactionNo").alias("frequency"),
        _revenue("monetary"),
    )
    return agg.select(
        "customer_no",
        "last_purchase",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def _active_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, first day of month) pairs of dated clean lines."""
    d = dated(fact).where(F.col("sale_date").isNotNull())
    return d.select("CustomerNo", F.trunc("sale_date", "month").alias("month")).distinct()


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def monthly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: active cohort members and the cohort size."""
    active = _active_months(fact)
    first = active.groupBy("CustomerNo").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    tagged = active.join(first, "CustomerNo").withColumn(
        "months_since", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_customers", "cohort_size")


def new_vs_repeat_customers(fact: DataFrame) -> DataFrame:
    """Per month: buying customers new that month and those returning from earlier months."""
    active = _active_months(fact)
    first = active.groupBy("CustomerNo").agg(F.min("month").alias("_first"))
    tagged = active.join(first, "CustomerNo")
    return tagged.groupBy(F.year("month").alias("year"), F.month("month").alias("month")).agg(
        F.count(F.when(F.col("month") == F.col("_first"), 1)).alias("new_customers"),
        F.count(F.when(F.col("month") != F.col("_first"), 1)).alias("returning_customers"),
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Units and value of cancelled lines per product (order number starting with 'C')."""
    q = read_quantity("Quantity")
    p = read_price("Price")
    returns = lines.where(
        F.col("TransactionNo").startswith("C") & F.col("ProductNo").isNotNull() & (q < 0) & (p > 0)
    ).select("ProductNo", (-q.cast("bigint")).alias("_units"), p.alias("_price"))
    return returns.groupBy(F.col("ProductNo").alias("product_no")).agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum("_units").alias("returned_units"),
        revenue("_units", "_price")["value"].alias("returned_value"),
    )


def product_price_range(fact: DataFrame) -> DataFrame:
    """Per product: lines, lowest, highest and distinct prices, and the unit-weighted mean price."""
    agg = fact.groupBy(F.col("ProductNo").alias("product_no")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.count_distinct("Price").alias("distinct_prices"),
        revenue().alias("_revenue"),
        _units("_units"),
    )
    return agg.select(
        "product_no", "lines", "min_price", "max_price", "distinct_prices",
        (F.col("_revenue.value") / F.col("_units").cast("double")).alias("mean_price"),
    )


def customer_spend(fact: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Exact revenue per (country, customer): lines summed per customer before the country lookup."""
    per_customer = fact.groupBy("CustomerNo").agg(revenue().alias("_revenue"))
    joined = per_customer.join(silver.customer_country(customers, countries), "CustomerNo", "left")
    return joined.select(F.col("CountryName").alias("country"), F.col("CustomerNo").alias("customer_no"), "_revenue")


def top_customers_per_country(spend: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending customers per country (ties at the cut kept), from ``customer_spend``.

    The rank filter over a window lets Catalyst limit every map task to its
    own top ``k`` per country before the shuffle.
    """
    top = top_k(spend, ["country"], "_revenue", k)
    return top.select("country", "customer_no", F.col("_revenue.value").alias("total_sales"), "rank")


def monthly_sales_change(monthly: DataFrame) -> DataFrame:
    """Month-over-month revenue change per known country; a gap month gives NULL."""
    dated_rows = monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()).withColumn(
        "_idx", F.col("year") * 12 + F.col("month")
    )
    prev = dated_rows.select("country", (F.col("_idx") + 1).alias("_idx"), F.col("total_sales").alias("prev_sales"))
    joined = dated_rows.join(prev, ["country", "_idx"], "left")
    return joined.select(
        "year", "month", "country", "total_sales", "prev_sales", (F.col("total_sales") - F.col("prev_sales")).alias("change")
    )


def repeat_purchase_gaps(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Days between a customer's consecutive orders, summarised per customer with two or more dated orders.

    An order's date is its earliest valid sale date; orders are taken in date
    order (ties by order number). The previous order comes from a
    range-partitioned neighbour pass, so a customer with very many orders is
    spread over many tasks. Output: customer_no, orders, median_gap_days
    (lower median), mean_gap_days, max_gap_days.
    """
    orders = (
        dated(fact)
        .where(F.col("sale_date").isNotNull())
        .groupBy("CustomerNo", "TransactionNo")
        .agg(F.min("sale_date").alias("order_date"))
    )
    nb = with_neighbours(orders, ["CustomerNo"], [F.col("order_date").asc(), F.col("TransactionNo").asc()], ["order_date"], partitions)
    gaps = nb.withColumn("_gap", F.when(F.col("has_prev"), F.datediff("order_date", "prev_order_date")))
    summary = gaps.groupBy(F.col("CustomerNo").alias("customer_no")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _gap)").cast("int").alias("median_gap_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return summary.where(F.col("orders") >= 2)


# ----------------------------------------------------------------------------
# Jobs over a folder of raw tables


def product_abc_classes(fact: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """A, B and C goods: the best sellers that bring ``a_share`` of revenue, those up to ``b_share``, the rest.

    ``share_above`` is the part of revenue from products that sell strictly
    more. Shipping and adjustments are no goods.
    """
    goods = fact.where(~F.col("ProductNo").isin(*NON_MERCHANDISE))
    sales = goods.groupBy(F.col("ProductNo").alias("product_no")).agg(revenue().alias("_revenue"))
    above = sum_above(sales, "_revenue", F.col("_revenue.value"), "_above")
    total = sales.agg(F.sum("_revenue.value").alias("_total"))
    shared = above.join(F.broadcast(total)).withColumn("share_above", F.col("_above") / F.col("_total"))
    kind = F.when(F.col("share_above") < a_share, "A").when(F.col("share_above") < b_share, "B").otherwise("C")
    return shared.select("product_no", F.col("_revenue.value").alias("total_sales"), "share_above", kind.alias("abc_class"))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return silver.fact_transactions(load(spark, root, "txn_lines")).select(*cleaning.FACT_COLUMNS)


def true_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month over all clean lines."""
    return true_monthly_sales(_fact(spark, root))


def sales_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """All-time sales per country."""
    t = silver.silver_tables(spark, root)
    return sales_by_country(t["fact_transactions"], t["dim_customers"], t["dim_countries"])


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per order."""
    return order_totals(_fact(spark, root))


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    """RFM per buying customer as of 2024-01-01."""
    return customer_rfm(_fact(spark, root))


def monthly_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention by first-purchase month."""
    return monthly_cohort_retention(_fact(spark, root))


def returns_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled units and value per product."""
    return returns_by_product(load(spark, root, "txn_lines"))


def new_vs_repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """New and returning buyers per month."""
    return new_vs_repeat_customers(_fact(spark, root))


def product_price_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Price range per product."""
    return product_price_range(_fact(spark, root))


def top_customers_per_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten customers per country."""
    t = silver.silver_tables(spark, root)
    return top_customers_per_country(customer_spend(t["fact_transactions"], t["dim_customers"], t["dim_countries"]))


def repeat_purchase_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive orders per repeat customer."""
    return repeat_purchase_gaps(_fact(spark, root))


def product_abc_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """A, B and C goods by their share of revenue."""
    return product_abc_classes(_fact(spark, root))


def monthly_sales_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of the monthly mart."""
    return monthly_sales_change(gold.monthly_sales_lazy(spark, root))


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, which the tests compare with

TRUE_MONTHLY_SALES_SQL = cleaning.with_base(
    "SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, "
    "CAST(sum(amount) AS DOUBLE) AS total_sales, CAST(sum(Quantity) AS BIGINT) AS total_quantity, count(*) AS lines "
    "FROM fact GROUP BY 1, 2"
)
SALES_BY_COUNTRY_SQL = cleaning.with_base(
    "SELECT CountryName AS country, CAST(sum(amount) AS DOUBLE) AS total_sales, CAST(sum(Quantity) AS BIGINT) AS total_quantity, "
    "count(DISTINCT TransactionNo) AS orders, count(DISTINCT CustomerNo) AS customers FROM enriched GROUP BY 1"
)
ORDER_TOTALS_SQL = cleaning.with_base(
    "SELECT TransactionNo, min(CustomerNo) AS customer_no, min(sale_date) AS order_date, count(*) AS lines, "
    "count(DISTINCT ProductNo) AS distinct_products, CAST(sum(Quantity) AS BIGINT) AS units, "
    "CAST(sum(amount) AS DOUBLE) AS value FROM fact GROUP BY TransactionNo"
)
CUSTOMER_RFM_SQL = cleaning.with_base(
    "SELECT CustomerNo AS customer_no, max(sale_date) AS last_purchase, "
    "CAST(date_diff('day', max(sale_date), DATE '2024-01-01') AS INTEGER) AS recency_days, "
    "count(DISTINCT TransactionNo) AS frequency, CAST(sum(amount) AS DOUBLE) AS monetary "
    "FROM fact WHERE sale_date IS NOT NULL GROUP BY CustomerNo"
)
_ACTIVE_CTE_SQL = """
active AS (SELECT DISTINCT CustomerNo, date_trunc('month', sale_date) AS month FROM fact WHERE sale_date IS NOT NULL),
firsts AS (SELECT CustomerNo, min(month) AS first_month FROM active GROUP BY CustomerNo)
"""
MONTHLY_COHORT_RETENTION_SQL = cleaning.with_base(
    """
SELECT CAST(f.first_month AS DATE) AS cohort_month,
  CAST((year(a.month) * 12 + month(a.month)) - (year(f.first_month) * 12 + month(f.first_month)) AS INTEGER) AS months_since,
  count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN firsts f USING (CustomerNo)
JOIN (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month) s USING (first_month)
GROUP BY 1, 2
""",
    _ACTIVE_CTE_SQL,
)
NEW_VS_REPEAT_CUSTOMERS_SQL = cleaning.with_base(
    """
SELECT CAST(year(a.month) AS INTEGER) AS year, CAST(month(a.month) AS INTEGER) AS month,
  count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
  count(*) FILTER (WHERE a.month <> f.first_month) AS returning_customers
FROM active a JOIN firsts f USING (CustomerNo) GROUP BY 1, 2
""",
    _ACTIVE_CTE_SQL,
)
RETURNS_BY_PRODUCT_SQL = cleaning.with_base(
    """
SELECT ProductNo AS product_no, count(*) AS return_lines, CAST(sum(-q) AS BIGINT) AS returned_units,
  CAST(sum(CAST(-q AS DECIMAL(10,0)) * CAST(p AS DECIMAL(27,8))) AS DOUBLE) AS returned_value
FROM valued WHERE TransactionNo LIKE 'C%' AND ProductNo IS NOT NULL AND q < 0 AND p > 0 GROUP BY ProductNo
"""
)
PRODUCT_PRICE_RANGE_SQL = cleaning.with_base(
    "SELECT ProductNo AS product_no, count(*) AS lines, min(Price) AS min_price, max(Price) AS max_price, "
    "count(DISTINCT Price) AS distinct_prices, CAST(sum(amount) AS DOUBLE) / CAST(sum(Quantity) AS DOUBLE) AS mean_price "
    "FROM fact GROUP BY ProductNo"
)
TOP_CUSTOMERS_PER_COUNTRY_SQL = cleaning.with_base(
    """
SELECT country, customer_no, CAST(revenue AS DOUBLE) AS total_sales, rank FROM (
  SELECT CountryName AS country, CustomerNo AS customer_no, sum(amount) AS revenue,
    CAST(rank() OVER (PARTITION BY CountryName ORDER BY sum(amount) DESC) AS INTEGER) AS rank
  FROM enriched GROUP BY 1, 2) WHERE rank <= 10
"""
)
MONTHLY_SALES_CHANGE_SQL = cleaning.with_base(
    """
SELECT m.year, m.month, m.country, m.total_sales, p.total_sales AS prev_sales, m.total_sales - p.total_sales AS change
FROM monthly m LEFT JOIN monthly p ON p.country = m.country AND p.year * 12 + p.month = m.year * 12 + m.month - 1
WHERE m.year IS NOT NULL AND m.month IS NOT NULL
""",
    gold.MONTHLY_SALES_CTE_SQL,
)
REPEAT_PURCHASE_GAPS_SQL = cleaning.with_base(
    """
SELECT customer_no, count(*) AS orders, CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_gap_days,
  avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
  SELECT CustomerNo AS customer_no,
    date_diff('day', lag(order_date) OVER (PARTITION BY CustomerNo ORDER BY order_date, TransactionNo), order_date) AS gap
  FROM (SELECT CustomerNo, TransactionNo, min(sale_date) AS order_date FROM fact WHERE sale_date IS NOT NULL GROUP BY 1, 2))
GROUP BY customer_no HAVING count(*) >= 2
"""
)
PRODUCT_ABC_CLASSES_SQL = cleaning.with_base(
    "SELECT *, CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM ("
    "SELECT product_no, CAST(amount AS DOUBLE) AS total_sales, CAST(coalesce((SELECT sum(b.amount) FROM goods b WHERE b.amount > a.amount), 0) AS DOUBLE) "
    "/ (SELECT CAST(sum(amount) AS DOUBLE) FROM goods) AS share_above FROM goods a)",
    "goods AS (SELECT ProductNo AS product_no, sum(amount) AS amount FROM fact WHERE ProductNo NOT IN ('SHIP', 'ADJ') GROUP BY 1)",
)
