"""Approximate answers with stated error bounds, and reproducible sampling.

* Distinct buyers per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, well inside a 5% tolerance.
* Line-amount quantiles: ``percentile_approx`` with accuracy 10,000, whose rank
  error (1 / accuracy) is far below the allowed one percentile point.
* Heavy hitters by units: a weighted Misra–Gries summary per partition (at
  most ``counters`` entries each, built from Arrow batches in one pass), merged
  by summing. The merged estimate undercounts a product by at most
  ``U / (counters + 1)`` units in total.
* Stratified sample: Bernoulli sampling of the clean lines right after the
  scan, where the partition contents and order are fixed by the input files,
  so the same seed and input give the same sample; the sample is then joined
  to the dimensions for its country.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from saleslake.functions import parse_mdy
from saleslake.plans import cleaning, silver
from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, ship_package


def approx_distinct_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and exact line count per calendar month of dated lines."""
    d = fact.withColumn("_sale_date", parse_mdy("Date")).where(F.col("_sale_date").isNotNull())
    return d.groupBy(F.year("_sale_date").alias("year"), F.month("_sale_date").alias("month")).agg(
        F.approx_count_distinct("CustomerNo", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_line_amount_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per country, with exact line counts."""
    amount = (F.col("Quantity") * F.col("Price")).cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    agg = enriched.groupBy(F.col("CountryName").alias("country")).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("country", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


SUMMARY_SCHEMA = StructType([StructField("item", StringType()), StructField("weight", DoubleType())])
_TOTAL = "\u0000total"  # summary row carrying the partition's total weight


def _misra_gries(counters: int):
    def summarise(batches):
        summary: dict[str, float] = {}
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            grouped = pdf.groupby("item", sort=False)["weight"].sum()
            total += float(grouped.sum())
            for item, w in grouped.items():
                summary[item] = summary.get(item, 0.0) + float(w)
            if len(summary) > counters:
                values = np.fromiter(summary.values(), dtype=float)
                cut = np.partition(values, len(values) - counters - 1)[len(values) - counters - 1]
                summary = {k: v - cut for k, v in summary.items() if v - cut > 0}
        rows = list(summary.items()) + [(_TOTAL, total)]
        yield pd.DataFrame(rows, columns=["item", "weight"])

    return summarise


def heavy_hitters(df: DataFrame, item: str, weight: str, counters: int = 2000) -> tuple[DataFrame, float]:
    """Merged weighted Misra–Gries summary (item, est) and the exact total weight.

    The lines are read once: each partition emits at most ``counters`` items
    plus its total, the summaries are summed per item and checkpointed (at
    most ``counters`` rows per partition). Each estimate is at most the true
    weight and at most total / (counters + 1) below it.
    """
    checkpoint_root(df.sparkSession)
    ship_package(df.sparkSession)
    pairs = df.select(F.col(item).cast("string").alias("item"), F.col(weight).cast("double").alias("weight"))
    summaries = pairs.mapInPandas(_misra_gries(counters), SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("est")).checkpoint(eager=True)
    total_row = merged.where(F.col("item") == _TOTAL).first()
    total = float(total_row.est) if total_row else 0.0
    return merged.where(F.col("item") != _TOTAL), total


def approx_top_products(fact: DataFrame, share: float = 0.0075, counters: int = 2000) -> DataFrame:
    """Products whose estimated units reach ``share`` of all units (one pass over the lines).

    With ``counters`` = 2000 the estimates are within 0.05% of all units, so
    every product with at least 1% is reported and none below 0.5% is.
    """
    hh, total = heavy_hitters(fact, "ProductNo", "Quantity", counters)
    return hh.where(F.col("est") >= F.lit(total * share)).select(F.col("item").alias("product_no"), F.col("est").alias("est_units"))


def stratified_line_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean lines (each line independently with chance ``fraction``).

    A hash of the seed and of the line's file and row decides, so the sample
    does not depend on how files are split over tasks.
    """
    t = silver.silver_tables(spark, root)
    lines = load(spark, root, "txn_lines")
    chance = F.pmod(F.xxhash64(F.lit(seed), lines["_metadata.file_name"], lines["_metadata.row_index"]), F.lit(1 << 30))
    chosen = lines.where(chance < F.lit(int(fraction * (1 << 30))))
    sampled = silver.fact_transactions(chosen).select(*cleaning.FACT_COLUMNS)
    enriched = silver.fact_enriched(sampled, t["dim_customers"], t["dim_countries"], t["dim_products"])
    return enriched.select("TransactionNo", "ProductNo", "CustomerNo", "Quantity", "Price", F.col("CountryName").alias("country"))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return silver.fact_transactions(load(spark, root, "txn_lines")).select(*cleaning.FACT_COLUMNS)


def approx_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated buyers per month."""
    return approx_distinct_customers(_fact(spark, root))


def approx_line_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated line-amount quantiles per country."""
    return approx_line_amount_quantiles(silver.enriched_from(spark, root))


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated top products by units."""
    return approx_top_products(_fact(spark, root))


def stratified_line_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent sample of clean lines in every country."""
    return stratified_line_sample(spark, root)
