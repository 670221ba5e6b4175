"""A running scan whose buckets are kept between runs, so that new records cost their own buckets only.

The scan of :mod:`tallyflow.operators.running` gives each record a value within
its bucket and each bucket a total per key.  Both are stored here, partitioned
by bucket.  New records are merged into their buckets, which are scanned anew
and replaced; a late record changes one bucket, and later ones follow when the
totals before them are added up on reading.  Records equal in all columns count
once, so a micro-batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.running import (
    BUCKET,
    DEFAULT_BUCKET_WIDTH,
    RunningAgg,
    bucket_totals,
    in_buckets,
    prefixes,
    results,
    running,
    scanned,
    with_elements,
)
from tallyflow.session import new_run_dir, path_exists, remove_written, written


class StoredScan:
    """A scan below ``folder`` with the arguments of :func:`tallyflow.operators.running.running`.

    Each call merges its rows, then returns running values: of all stored
    records if ``whole``, else of the buckets from the first changed one on,
    in which all values that may have changed lie.
    """

    def __init__(self, folder: str, whole: bool = False):
        self.folder = folder
        self.whole = whole

    def __call__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, aggs: Sequence[RunningAgg],
                 bucket_width: int = DEFAULT_BUCKET_WIDTH, copies: bool = True) -> DataFrame:
        order = [order] if isinstance(order, str) else list(order)
        rows = in_buckets(df, keys, order, bucket_width)
        changed = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        spark = df.sparkSession
        if changed:
            if path_exists(spark, f"{self.folder}/rows"):
                before = self._read(spark, "rows").where(F.col(BUCKET).isin(changed))
                rows = rows.unionByName(before.select(*rows.columns))
            rows = with_elements(rows.distinct(), order, aggs)
            # A copy first, as the partitions that it was read from are replaced.
            folder = new_run_dir(spark, "merged")
            merged = written(scanned(rows, keys, order, aggs), folder)
            self._replace(bucket_totals(merged, keys, order, aggs), "totals")
            self._replace(merged, "rows")
            remove_written(spark, folder)
        elif not path_exists(spark, f"{self.folder}/rows"):
            return running(df, keys, order, aggs, bucket_width)
        stored = self._read(spark, "rows")
        if not self.whole:
            stored = stored.where(F.col(BUCKET) >= min(changed)) if changed else stored.where(F.lit(False))
        joined = stored.join(prefixes(self._read(spark, "totals"), keys, aggs), [*keys, BUCKET])
        return results(joined, df.columns, aggs)

    def _read(self, spark, name: str) -> DataFrame:
        # Bucket numbers are inferred from folder names, so they may come back narrower.
        return spark.read.parquet(f"{self.folder}/{name}").withColumn(BUCKET, F.col(BUCKET).cast("bigint"))

    def _replace(self, rows: DataFrame, name: str) -> None:
        """Write the rows of whole buckets in place of what these held."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(f"{self.folder}/{name}"))
