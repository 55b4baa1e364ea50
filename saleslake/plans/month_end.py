"""Month-end sales reports, kept as they were, and how late lines changed them.

The report of a date holds the revenue of every sale month from the lines that
had arrived before it. Each report is stored once; comparing neighbouring
reports shows which months were restated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import added, parse_mdy, revenue, utc_date
from saleslake.plans import cleaning
from saleslake.plans.tables import load
from saleslake.session import source_tag, work_dir
from saleslake.sources import read_parquet, write_parquet


def month_end_reports(lines: DataFrame, dates: Sequence[dt.date] = ()) -> DataFrame:
    """Reports as (report_date, year, month, total_sales, lines), from raw sales lines.

    A report date is the first day of a month; lines that arrived before its
    00:00 UTC count. Without ``dates`` there is one report for each month up to
    the last arrival. Lines without a valid sale date or arrival don't count.

    Lines are summed once per month of arrival and sale; only these sums, a few
    for each pair of months, are added up again for every later report.
    """
    clean = cleaning.clean_lines(lines, keep=["arrived_at"]).withColumn("sale_date", parse_mdy("Date"))
    first_report = F.add_months(F.trunc(utc_date("arrived_at"), "month"), 1).alias("first_report")
    arrived = (
        clean.where("sale_date is not null and arrived_at is not null")
        .groupBy(first_report, F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(revenue().alias("sales"), F.count(F.lit(1)).alias("lines"))
    )
    if dates:
        reports = F.filter(F.array(*map(F.lit, dates)), lambda d: d >= F.col("first_report"))
        dated = arrived.select("*", F.explode(reports).alias("report_date"))
    else:
        last = arrived.agg(F.max("first_report").alias("last_report"))
        reports = F.sequence("first_report", "last_report", F.expr("interval 1 month"))
        dated = arrived.join(F.broadcast(last)).select("*", F.explode(reports).alias("report_date"))
    return dated.groupBy("report_date", "year", "month").agg(added("sales")["value"].alias("total_sales"), F.sum("lines").alias("lines"))


def store_reports(reports: DataFrame, path: str) -> None:
    """Stores each date's report beside the others; a date stored before is replaced."""
    write_parquet(reports.repartition("report_date"), path, ["report_date"], keep_history=True)


def restatements(reports: DataFrame) -> DataFrame:
    """The sale months that gained lines since the report one month earlier, with both totals.

    ``previous_sales`` is NULL if that report didn't have the sale month.
    """
    earlier = reports.select(
        F.add_months("report_date", 1).alias("report_date"), "year", "month", F.col("total_sales").alias("previous_sales"), F.col("lines").alias("previous_lines")
    )
    both = reports.join(earlier, ["report_date", "year", "month"], "left")
    gained = both.withColumn("new_lines", F.col("lines") - F.coalesce("previous_lines", F.lit(0)))
    return gained.where("new_lines > 0").select("report_date", "year", "month", "total_sales", "previous_sales", "new_lines")


def month_end_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the report of every month end and returns what changed from each to the next."""
    path = work_dir(spark, "month_end_reports", source_tag(root))
    store_reports(month_end_reports(load(spark, root, "txn_lines")), path)
    return restatements(read_parquet(spark, path))


# DuckDB SQL stating the same result, which the tests compare with.
MONTH_END_RESTATEMENTS_SQL = cleaning.with_base(
    """
SELECT report_date, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CAST(coalesce(sum(amount) OVER earlier, 0) + amount AS DOUBLE) AS total_sales, CAST(sum(amount) OVER earlier AS DOUBLE) AS previous_sales, new_lines
FROM arrived WINDOW earlier AS (PARTITION BY year, month ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
""",
    """
arrived AS (
  SELECT CAST(date_trunc('month', arrived_at) + INTERVAL 1 MONTH AS DATE) AS report_date, year(sale_date) AS year, month(sale_date) AS month,
    sum(amount) AS amount, count(*) AS new_lines
  FROM fact WHERE sale_date IS NOT NULL AND arrived_at IS NOT NULL GROUP BY 1, 2, 3
)
""",
)
