"""Erasing the personal data of customers who stopped buying, in every stored layer.

Names and addresses become empty text; sales and all other columns stay. A
layer is rewritten only where it holds something to erase, and its old files
go with the rewrite. The new rows are set aside first, already erased, so a
stop in between leaves nothing of the old values behind a second run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import parse_mdy
from saleslake.operators.columns import STAMP_COLUMNS
from saleslake.session import checkpoint_root
from saleslake.sources import insert_overwrite, read_parquet, read_table, write_parquet

PERSONAL = ["FirstName", "LastName", "Email"]


def lapsed_customers(fact: DataFrame, since: dt.date) -> DataFrame:
    """CustomerNo of those who bought before ``since`` and not from then on; lines without a valid date don't count."""
    last = fact.select("CustomerNo", parse_mdy("Date").alias("day")).where("day is not null").groupBy("CustomerNo").agg(F.max("day").alias("last"))
    return last.where(F.col("last") < F.lit(since)).select("CustomerNo")


def _to_erase() -> Column:
    values = [F.coalesce(F.col(c) != "", F.lit(False)) for c in PERSONAL]
    return F.col("_lapsed").isNotNull() & (values[0] | values[1] | values[2])


def _marked(records: DataFrame, lapsed: DataFrame) -> DataFrame:
    return records.join(lapsed.select("CustomerNo", F.lit(True).alias("_lapsed")), "CustomerNo", "left")


def _erased(records: DataFrame, lapsed: DataFrame) -> DataFrame | None:
    """The records without lapsed customers' personal data, set aside; None if they hold none."""
    marked = _marked(records, lapsed)
    if marked.where(_to_erase()).isEmpty():
        return None
    gone = F.col("_lapsed").isNotNull()
    return marked.withColumns({c: F.when(gone & F.col(c).isNotNull(), "").otherwise(F.col(c)) for c in PERSONAL}).select(records.columns).checkpoint()


def erase_personal_data(spark: SparkSession, lapsed: DataFrame, datasets: Sequence[str] = (), tables: Sequence[str] = ()) -> None:
    """Empties FirstName, LastName and Email of ``lapsed`` customers in raw ``datasets`` (paths) and catalog ``tables``.

    NULLs stay NULL. Datasets are partitioned by run date, and only run dates
    with something to erase are rewritten. Running again changes nothing.
    """
    checkpoint_root(spark)
    lapsed = lapsed.checkpoint()
    for path in datasets:
        stored = read_parquet(spark, path)
        dates = _marked(stored, lapsed).where(_to_erase()).select(*STAMP_COLUMNS).distinct()
        clean = _erased(stored.join(F.broadcast(dates), list(STAMP_COLUMNS), "left_semi"), lapsed)  # one row per run date
        if clean is not None:
            write_parquet(clean, path, STAMP_COLUMNS, keep_history=True)
    for name in tables:
        clean = _erased(read_table(spark, name), lapsed)
        if clean is not None:
            insert_overwrite(clean, name)
