"""File sources and sinks: CSV, JSON, Parquet, text lines, literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Reads headed CSV with a per-source separator.

    With ``schema`` the columns are declared (no inference pass, keys keep
    leading zeros); without it types are inferred from the contents, which
    costs an extra pass over the files. A UTF-8 byte-order mark is not part
    of the first column name. Extra reader options pass through (e.g.
    ``escape='"'`` for doubled quotes).
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads line-delimited JSON; nested structs and arrays are kept."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, **filters: object) -> DataFrame:
    """Reads a Parquet dataset; partition columns come back from the directory names.

    Equality ``filters`` on partition columns are applied right away so that
    Spark prunes the other partition directories.
    """
    df = spark.read.parquet(path)
    for column, value in filters.items():
        df = df.where(df[column] == value)
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads text files as one row per line in column ``value``."""
    return spark.read.text(path)


def from_rows(spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str) -> DataFrame:
    """A small table from local rows and an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), keep_history: bool = False) -> None:
    """Overwrites a Parquet dataset, partitioned by ``partition_by``.

    By default the whole dataset is replaced (one snapshot). With
    ``keep_history`` only the partitions present in ``df`` are replaced, so
    earlier run dates survive.
    """
    writer = df.write.mode("overwrite")
    if keep_history:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
