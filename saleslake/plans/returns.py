"""Returned goods booked against the purchases that they cancel.

A customer's units of a product form a stack: purchases add units, a return
takes the latest ones. A purchase's units lie between the height of the stack
before it and after it, and those above its lowest later height were returned.
Heights come from running sums and minima, so no row is visited one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions import parse_mdy, read_quantity, revenue
from saleslake.plans import cleaning
from saleslake.plans.tables import load

STACK = ["CustomerNo", "ProductNo"]


def _events(lines: DataFrame) -> DataFrame:
    """Dated purchases, and the returned units of each day; ``change`` is what they add to the stack."""
    dated = lines.withColumn("sale_date", parse_mdy("Date")).where("sale_date is not null")
    bought = cleaning.clean_lines(dated, keep=["sale_date"]).select(*STACK, "sale_date", "TransactionNo", "Quantity", "Price", F.col("Quantity").cast("long").alias("change"))
    units = read_quantity("Quantity").cast("long")
    back = dated.where(F.col("TransactionNo").startswith("C") & F.col("CustomerNo").isNotNull() & F.col("ProductNo").isNotNull() & (units < 0))
    daily = back.groupBy(*STACK, "sale_date").agg(F.sum(units).alias("change"))
    return bought.unionByName(daily, allowMissingColumns=True)


def with_returned_units(lines: DataFrame) -> DataFrame:
    """Every dated purchase with ``returned``, the number of its units that later returns cancel.

    ``lines`` are raw sales lines. Each returned unit cancels the latest
    purchased unit of the same customer and product that is not cancelled yet.
    Purchases come before returns within a day; among a day's purchases a
    greater TransactionNo is later, then a greater Price. Returned units that
    find no purchase are ignored, as is the price of a return.
    """
    keys = Window.partitionBy(*STACK)
    # Returns have no TransactionNo here and come last in their day.
    order = keys.orderBy("sale_date", F.col("TransactionNo").asc_nulls_last(), "Price")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = keys.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    summed = _events(lines).withColumns({"place": F.row_number().over(order), "sum": F.sum("change").over(so_far)})
    # Returns that find nothing can't take the stack below zero.
    until = keys.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = summed.withColumn("height", F.col("sum") - F.least(F.min("sum").over(until), F.lit(0)))
    stacked = heights.withColumn("lowest", F.least("height", F.coalesce(F.min("height").over(later), F.col("height"))))
    left = F.greatest(F.lit(0), F.col("lowest") - (F.col("height") - F.col("change")))
    return stacked.where("change > 0").select(*STACK, "TransactionNo", "sale_date", "Quantity", "Price", (F.col("change") - left).alias("returned"))


def net_sales(lines: DataFrame) -> DataFrame:
    """Per month of purchase: gross sales, returned units, their value at the purchase price, and what remains."""
    bought = with_returned_units(lines)
    out = bought.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        revenue().alias("gross"),
        F.sum("returned").alias("returned_units"),
        revenue("returned").alias("back"),
        revenue(F.col("Quantity") - F.col("returned")).alias("net"),
    )
    return out.select(
        "year", "month", F.col("gross.value").alias("gross_sales"), "returned_units", F.col("back.value").alias("returned_sales"), F.col("net.value").alias("net_sales")
    )


def net_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly web-shop revenue net of returned goods."""
    return net_sales(load(spark, root, "web_lines"))
