"""Running distinct counts per key.

The running number of distinct values of a key after each row equals the
number of *first occurrences* of (key, value) at or before that row.  First
occurrences come from one aggregate (``min(order)`` per key and value,
combined map-side), and are merged into the rows as weight-1 markers sorted
just before the row they belong to.  A running sum of the weights is the
distinct count, computed with the bucketed running scan.  No set of values
is ever held per key, so a key with many distinct values costs no memory
beyond a bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.running import DEFAULT_BUCKET_WIDTH, RunningSum, running


def running_distinct(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str = "distinct_count",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the number of distinct non-null ``value`` among the key's rows up to each row."""
    keys = list(keys)
    # Null values get weight 0 rather than a filter: both branches then read
    # the same input plan, and Spark computes it once.
    firsts = (
        df.groupBy(*keys, value)
        .agg(F.min(order).alias(order))
        .select(*keys, order, F.when(F.col(value).isNull(), 0).otherwise(1).alias("__w"),
                F.lit(0).alias("__row"))
    )
    rows = df.withColumn("__w", F.lit(0)).withColumn("__row", F.lit(1))
    marks = rows.unionByName(firsts, allowMissingColumns=True)
    counted = running(marks, keys, [order, "__row"], [RunningSum(name, "__w")], bucket_width=bucket_width)
    return counted.where(F.col("__row") == 1).drop("__w", "__row")
