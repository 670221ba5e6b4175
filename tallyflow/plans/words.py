"""Text line jobs: counting lines and words that start with a capital N.

The test is case-sensitive and untrimmed: the first character must be the
Latin capital letter N (U+004E), so ``north``, `` North`` and ``Ñandú`` are
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import new_run_dir
from tallyflow.sinks.text import delimited_line, write_lines
from tallyflow.sources.tables import read_table

PREFIX = "N"
# Characters that separate words: space, tab, carriage return, line feed.
WORD_SEPARATORS = "[ \t\r\n]+"


def lines_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines", ["line_no", "line"])


def line_counts(lines: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """How often each whole line starting with ``prefix`` occurs (lines are not split)."""
    kept = lines.where(F.col("line").startswith(prefix))
    return kept.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


def token_counts(lines: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """How often each word starting with ``prefix`` occurs over all lines."""
    words = lines.select(F.explode(F.split(F.col("line"), WORD_SEPARATORS)).alias("word"))
    kept = words.where((F.col("word") != "") & F.col("word").startswith(prefix))
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def line_count_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Count prefixed lines and write ``text count`` lines separated by one space."""
    line_counts(lines).write.mode("overwrite").parquet(f"{out_dir}/rows")
    counts = spark.read.parquet(f"{out_dir}/rows")
    write_lines(counts, f"{out_dir}/line_counts", delimited_line(["line", "occurrences"], " "))
    return counts


def prefix_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_count_job(spark, lines_table(spark, base_dir), new_run_dir(spark, "prefix_line_count"))


def prefix_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_counts(lines_table(spark, base_dir))


# The same reports as plain SQL over table text_lines, checked against the DataFrames by the tests.
LINE_COUNTS_SQL = """
SELECT line, count(*) AS occurrences FROM text_lines WHERE starts_with(line, 'N') GROUP BY line
"""
TOKEN_COUNTS_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(line, '[ \t\r\n]+')) AS word FROM text_lines)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' AND starts_with(word, 'N') GROUP BY word
"""
