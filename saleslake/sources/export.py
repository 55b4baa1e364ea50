"""JSON records for serving clients: one object per row, NULLs written out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_records(df: DataFrame, column: str = "json") -> DataFrame:
    """Adds ``column``: the row as one JSON object with every member, NULL as null."""
    return df.withColumn(column, F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Writes the rows as JSON lines into ``path`` (replacing it), NULL members kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
