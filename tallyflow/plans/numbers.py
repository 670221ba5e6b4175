"""Integer routing jobs: tag each number even or odd and route by tag.

A number is even when dividing by 2 leaves remainder 0, negatives and 0
included; ``-3`` is odd.  Null numbers are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.tables import read_table


def numbers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "signed_numbers", ["seq", "n"])


def tag_parity(numbers: DataFrame) -> DataFrame:
    """``seq, tag, n`` for every non-null number, tag ``even`` or ``odd``."""
    kept = numbers.where(F.col("n").isNotNull())
    tag = F.when(F.col("n") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return kept.select("seq", tag.alias("tag"), "n")


def branch(tagged: DataFrame, tag: str) -> DataFrame:
    """The rows routed to one branch."""
    return tagged.where(F.col("tag") == tag)


def number_parity_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_parity(numbers_table(spark, base_dir))


def numbers_even(spark: SparkSession, base_dir: str) -> DataFrame:
    return branch(tag_parity(numbers_table(spark, base_dir)), "even")


def numbers_odd(spark: SparkSession, base_dir: str) -> DataFrame:
    return branch(tag_parity(numbers_table(spark, base_dir)), "odd")


# The same reports as plain SQL over table signed_numbers, checked against the DataFrames by the tests.
PARITY_SQL = """
SELECT seq, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS tag, n FROM signed_numbers WHERE n IS NOT NULL
"""
EVEN_SQL = "SELECT seq, 'even' AS tag, n FROM signed_numbers WHERE n % 2 = 0"
ODD_SQL = "SELECT seq, 'odd' AS tag, n FROM signed_numbers WHERE n % 2 <> 0"
