"""Catalog tables: create databases, replace tables, overwrite rows by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Creates the database if it does not exist yet (optionally at ``location``)."""
    if spark.catalog.databaseExists(name):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Reads a catalog table by qualified name."""
    return spark.table(name)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), location: str | None = None) -> None:
    """Replaces a managed table (definition and rows), partitioned by ``partition_by``.

    The database part of ``name`` is created first when missing. Files that a
    stopped run left in the table's folder are not touched: the table then gets
    a folder of its own beside them.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0], location)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(name)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        database, _, table = name.rpartition(".")
        home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        writer.option("path", f"{home}/{table}-{uuid.uuid4().hex}").saveAsTable(name)


def insert_overwrite(df: DataFrame, name: str, partition_by: Sequence[str] = (), location: str | None = None) -> None:
    """Replaces the rows of a table, keeping its definition; creates it if missing.

    ``insertInto`` binds by position, so the columns are first put in the
    target's order by name; a missing or extra column is an error.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        save_table(df, name, partition_by, location)
        return
    target = spark.table(name).columns
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in target if c.lower() not in lower]
    extra = sorted(set(lower) - {c.lower() for c in target})
    if missing or extra:
        raise ValueError(f"columns differ from {name}: missing {missing}, extra {extra}")
    df.select(*[lower[c.lower()] for c in target]).write.insertInto(name, overwrite=True)
