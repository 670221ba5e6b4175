"""Running distinct counts that go on from the last run.

A running distinct count adds up first occurrences (see
:mod:`tallyflow.operators.distinct`).  Here these are kept in an index, in
folders of the values' hash, so the values of a micro-batch are looked up in the
folders that they fall into and only new first occurrences are written.  A late
record may come before what was the first occurrence until then: it gets a mark
of +1 and the old place one of -1.  Rows and marks go into a stored scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.running import DEFAULT_BUCKET_WIDTH, RunningSum
from tallyflow.session import path_exists
from tallyflow.streaming.stored_scan import StoredScan


class StoredDistinct:
    """Counts below ``folder`` for micro-batch ``number``, with the arguments of ``running_distinct``.

    A call merges its rows and returns the key, order and count of each row
    from the first changed bucket on.  A micro-batch only looks at what those
    before it found, so repeating it after a stop changes nothing.
    """

    def __init__(self, folder: str, number: int, hash_folders: int = 16):
        self.folder = folder
        self.number = number
        self.hash_folders = hash_folders

    def __call__(self, df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "distinct_count",
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
        firsts = self._new_firsts(df, keys, order, value)
        mark = lambda rows, at, weight: rows.select(*keys, F.col(at).alias(order), F.lit(weight).alias("__w"), F.lit(0).alias("__row"))
        marks = mark(firsts, "first", 1).union(mark(firsts.where("before is not null"), "before", -1))
        rows = df.select(*keys, order, F.lit(0).alias("__w"), F.lit(1).alias("__row")).union(marks)
        counted = StoredScan(f"{self.folder}/scan")(rows, keys, [order, "__row", "__w"], [RunningSum(name, "__w")], bucket_width)
        return counted.where("__row = 1").drop("__w", "__row")

    def _new_firsts(self, df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
        """Values seen for the first time, or earlier than ``before``, added to the index."""
        spark, index, same = df.sparkSession, f"{self.folder}/firsts", ["part", *keys, value]
        seen = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.min(order).alias("first"))
        seen = seen.withColumn("part", F.pmod(F.xxhash64(*keys, value), F.lit(self.hash_folders)).cast("int"))
        firsts = seen.withColumn("before", F.lit(None).cast(seen.schema["first"].dataType))
        schema = firsts.schema
        if path_exists(spark, index):
            touched = [r.part for r in seen.select("part").distinct().collect()]
            known = spark.read.schema(schema).parquet(index).where((F.col("batch") < self.number) & F.col("part").isin(touched))
            # The small side of this join is the micro-batch, so the index need not be shuffled.
            known = known.select(*same, "first").join(seen.select(*same), same).groupBy(*same).agg(F.min("first").alias("before"))
            firsts = seen.join(known, same, "left").where("before is null or first < before")
        path = f"{index}/batch={self.number}"
        firsts.select(*schema.names).repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
        return spark.read.schema(schema).parquet(path)
