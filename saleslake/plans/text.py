"""Word count over text files, as the classic MapReduce example does.

Words are the non-empty pieces between runs of space, tab, newline, carriage
return and form feed; case and punctuation are kept. The count is an
``explode`` plus a hash aggregate with map-side combining, so a very common
word is summed inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.sources import read_lines

# The separators of the classic tokenizer: space, tab, newline, carriage return, form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per distinct word with its number of occurrences; NULL text adds nothing."""
    words = lines.select(F.explode(F.split(F.col(column), WORD_SEPARATORS)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Counts the words of the text files under ``path``, read as lines."""
    return word_count(read_lines(spark, path))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
