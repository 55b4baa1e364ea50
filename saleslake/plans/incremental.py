"""Incremental loading of the sales fact, one arrival-day batch at a time.

Batches are folders named by arrival date. A run loads, in one Spark job,
every batch newer than the last one recorded, writes the clean lines
partitioned by arrival date replacing only those partitions, and then records
the newest loaded date. Re-running replaces the same partitions (no
duplicates); a run stopped before recording is simply repeated. Each loaded day
also gets one row of nulls in the table's files, so that a day that has no
clean line any more is replaced too; ``loaded_lines`` reads the table without them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from saleslake.functions import utc_date
from saleslake.plans import cleaning
from saleslake.plans.tables import TXN_SCHEMA
from saleslake.sources import write_parquet

CONTROL_SCHEMA = StructType([StructField("last_loaded", DateType())])


def last_loaded(spark: SparkSession, control_path: str) -> dt.date | None:
    """The newest arrival date recorded as loaded, or None before the first run."""
    try:
        row = spark.read.schema(CONTROL_SCHEMA).parquet(control_path).agg(F.max("last_loaded")).first()
    except Exception as exc:  # no control record yet
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return row[0] if row else None


def loaded_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean lines loaded so far, with their arrival date."""
    return spark.read.parquet(table_path).where(F.col("Quantity").isNotNull()).select(*cleaning.FACT_COLUMNS, "arrival_date")


def load_batches(
    spark: SparkSession, batches: Mapping[dt.date, str], table_path: str, control_path: str, reload: bool = False
) -> DataFrame:
    """Loads every batch newer than the recorded one (all of them with ``reload``) and returns the table."""
    done = None if reload else last_loaded(spark, control_path)
    todo = sorted(d for d in batches if done is None or d > done)
    if todo:
        lines = spark.read.schema(TXN_SCHEMA).parquet(*[batches[d] for d in todo])
        clean = cleaning.clean_lines(lines, keep=["arrived_at"]).withColumn("arrival_date", utc_date("arrived_at")).drop("arrived_at")
        days = spark.createDataFrame([(d,) for d in todo], StructType([StructField("arrival_date", DateType())]))
        write_parquet(clean.unionByName(days, allowMissingColumns=True), table_path, ["arrival_date"], keep_history=True)
        spark.createDataFrame([(todo[-1],)], CONTROL_SCHEMA).write.mode("overwrite").parquet(control_path)
    return loaded_lines(spark, table_path)
