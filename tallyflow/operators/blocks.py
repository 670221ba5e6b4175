"""Fixed-size record blocks per key: tumbling block sums and sliding last-N sums.

Both need each row's position within its key.  Positions come from the
bucketed running count, so a key holding a large share of the feed is still
numbered by many tasks; block totals are then an ordinary grouping on
``(key, block)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.running import DEFAULT_BUCKET_WIDTH, RunningCount, Scan, running


def positions(
    df: DataFrame, keys: Sequence[str], order: str, name: str = "position",
    bucket_width: int = DEFAULT_BUCKET_WIDTH, scan: Scan = running,
) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``."""
    return scan(df, keys, order, [RunningCount(name)], bucket_width=bucket_width)


def block_sums(
    df: DataFrame, keys: Sequence[str], order: str, value: str, size: int,
    bucket_width: int = DEFAULT_BUCKET_WIDTH, scan: Scan = running,
) -> DataFrame:
    """Sum of each consecutive, non-overlapping block of ``size`` rows per key.

    Rows 1..size form block 1, and so on.  Only complete blocks are
    returned: ``*keys, block_no, block_sum`` with a 64-bit sum.
    """
    numbered = positions(df.select(*keys, order, value), keys, order, "__pos", bucket_width, scan)
    blocks = numbered.withColumn("block_no", F.expr(f"(__pos - 1) div {int(size)} + 1"))
    sums = blocks.groupBy(*keys, "block_no").agg(
        F.sum(F.col(value).cast("bigint")).alias("block_sum"), F.count(F.lit(1)).alias("__rows")
    )
    return sums.where(F.col("__rows") == size).drop("__rows")


def sliding_sums(
    df: DataFrame, keys: Sequence[str], order: str, value: str, size: int, name: str = "window_sum",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """For every row that is at least the ``size``-th of its key, the sum of its last ``size`` rows.

    Rows are numbered per key, cut into position buckets, and the last
    ``size - 1`` rows of each bucket are copied into the next bucket as a
    halo.  A window ``rowsBetween(-(size-1), 0)`` partitioned by
    ``(key, position bucket)`` then sees every row's predecessors, so no
    task holds more than one bucket of a key.
    """
    width = max(int(bucket_width), size)
    numbered = positions(df.select(*keys, order, value), keys, order, "__pos", bucket_width)
    numbered = numbered.withColumn("__pb", F.expr(f"(__pos - 1) div {width}"))
    halo = (
        numbered.where(F.expr(f"(__pos - 1) % {width} >= {width - (size - 1)}"))
        .withColumn("__pb", F.col("__pb") + 1)
        .withColumn("__halo", F.lit(True))
    )
    rows = numbered.withColumn("__halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy(*keys, "__pb").orderBy("__pos").rowsBetween(-(size - 1), 0)
    summed = rows.withColumn(name, F.sum(F.col(value).cast("bigint")).over(w))
    return summed.where(~F.col("__halo") & (F.col("__pos") >= size)).drop("__pb", "__halo", "__pos")
