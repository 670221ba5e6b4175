"""Grouped aggregates: totals, means, shares and arg-max per group.

All aggregates here are decomposable, so Spark combines them map-side before
the shuffle and a hot group costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_sum_mean(
    df: DataFrame, keys: Sequence[str], value: str, count_name: str = "rows",
    sum_name: str = "total", mean_name: str | None = "mean",
) -> DataFrame:
    """Per group: number of rows, 64-bit sum of ``value`` and their mean as a double."""
    aggs = [F.count(F.lit(1)).alias(count_name), F.sum(F.col(value).cast("bigint")).alias(sum_name)]
    out = df.groupBy(*keys).agg(*aggs)
    if mean_name:
        out = out.withColumn(mean_name, F.col(sum_name) / F.col(count_name))
    return out


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie: str,
    largest: bool = True,
) -> DataFrame:
    """Per group of ``keys``, the row with the largest (or smallest) ``value``.

    Ties go to the smallest ``tie`` (code-point order for text).  The
    result has the keys, ``tie`` and ``value``.  With no keys there is one
    row overall, or none for empty input.  The choice is a ``min`` over an
    ordered struct, which Spark combines map-side, so a group with many
    candidates never gathers in one task.
    """
    rank: Column = -F.col(value).cast("bigint") if largest else F.col(value)
    best = F.min(F.struct(rank.alias("r"), F.col(tie).alias("t"), F.col(value).alias("v")))
    out = df.groupBy(*keys).agg(best.alias("__best")).where(F.col("__best").isNotNull())
    return out.select(*keys, F.col("__best.t").alias(tie), F.col("__best.v").alias(value))


def share_of_total(df: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Add ``value`` divided by the sum of ``value`` over all rows (null when that sum is 0).

    Meant for already-aggregated inputs (one row per group); the total is a
    global window over those rows.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(name, F.when(total != 0, F.col(value) / total))
