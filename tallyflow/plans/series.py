"""Keyed reading jobs: ten-reading block sums and sliding last-ten sums.

``series_readings`` holds (seq, series_id, reading) in arrival order.  Rows
with a null reading are left out.  Positions within a series follow seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.blocks import block_sums, positions, sliding_sums
from tallyflow.operators.running import Scan, running
from tallyflow.sources.tables import read_table

BLOCK_SIZE = 10


def readings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_readings", ["seq", "series_id", "reading"])


def kept_readings(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("reading").isNotNull())


def series_blocks(readings: DataFrame, size: int = BLOCK_SIZE, bucket_width: int | None = None, scan: Scan = running) -> DataFrame:
    """Sum of every complete block of ``size`` consecutive readings per series."""
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    return block_sums(kept_readings(readings), ["series_id"], "seq", "reading", size, scan=scan, **kw)


def numbered_readings(readings: DataFrame, scan: Scan = running) -> DataFrame:
    """The readings as :func:`series_blocks` numbers them, for callers that keep the scan."""
    return positions(kept_readings(readings).select("series_id", "seq", "reading"), ["series_id"], "seq", "__pos", scan=scan)


def series_sliding(readings: DataFrame, size: int = BLOCK_SIZE, bucket_width: int | None = None) -> DataFrame:
    """For every reading from the ``size``-th on, the sum of its series' last ``size`` readings."""
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    out = sliding_sums(kept_readings(readings), ["series_id"], "seq", "reading", size, "last10_sum", **kw)
    return out.select("seq", "series_id", "last10_sum")


def series_totals(readings: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Per series: kept readings, their 64-bit total and complete blocks."""
    out = kept_readings(readings).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("total")
    )
    return out.withColumn("blocks", F.expr(f"readings div {int(size)}"))


def series_block_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_blocks(readings_table(spark, base_dir))


def series_sliding_block_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_sliding(readings_table(spark, base_dir))


def series_key_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_totals(readings_table(spark, base_dir))


# The same reports as plain SQL over table series_readings, checked against the DataFrames by the tests.
BLOCK_SUMS_SQL = """
WITH r AS (SELECT series_id, reading, row_number() OVER (PARTITION BY series_id ORDER BY seq) AS pos
           FROM series_readings WHERE reading IS NOT NULL),
b AS (SELECT series_id, (pos - 1) // 10 + 1 AS block_no, CAST(sum(reading) AS BIGINT) AS block_sum, count(*) AS n
      FROM r GROUP BY series_id, (pos - 1) // 10 + 1)
SELECT series_id, block_no, block_sum FROM b WHERE n = 10
"""
SLIDING_SUMS_SQL = """
WITH r AS (SELECT seq, series_id,
                  sum(reading) OVER (PARTITION BY series_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s,
                  row_number() OVER (PARTITION BY series_id ORDER BY seq) AS pos
           FROM series_readings WHERE reading IS NOT NULL)
SELECT seq, series_id, CAST(s AS BIGINT) AS last10_sum FROM r WHERE pos >= 10
"""
KEY_TOTALS_SQL = """
SELECT series_id, count(*) AS readings, CAST(sum(reading) AS BIGINT) AS total, count(*) // 10 AS blocks
FROM series_readings WHERE reading IS NOT NULL GROUP BY series_id
"""
