"""Cutting a table into shards under a byte limit, by extendible hashing.

Rows are filed under the leading bits of their key's hash.  A bucket over the
limit splits on one more bit, any other stays as it is, so shards follow the
data and not a fixed modulus.  All of it is grouped sums and equi-joins over
hash prefixes: no task holds a bucket, and the directory has a few entries per
shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.tables import read_table

HASH_BITS = 63
SHARD_BYTES = 64 << 20


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard whose texts have at most ``max_bytes`` UTF-8 bytes together.

    Returns one row per input row: the id column, ``n_bytes``, ``shard`` (the
    hash prefix as a string of bits, empty for a single shard), ``depth`` (its
    length) and ``shard_bytes``.  A null text has no bytes; a null id hashes
    like any value.  Rows with one id always share a shard, so only a single
    id, such as one very long text, can exceed the limit, in a shard of its own.
    """
    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).bitwiseAND((1 << HASH_BITS) - 1).alias("hash"), size.alias("bytes"))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # A few bits more than an even split would need, so that few buckets must be looked at row by row.
    base = min(max(math.ceil(math.log2(max(total, 1) / max_bytes)) + 3, 0), 40)
    rows = rows.withColumn("bucket", _prefix(F.lit(base)))
    buckets = _sums(rows, "bucket")
    upper = _levels(buckets.withColumnRenamed("bucket", "prefix"), 0, base, lambda d: F.call_function("shiftrightunsigned", F.col("prefix"), F.lit(base) - d))
    crowded = buckets.filter(_splits(max_bytes)).select("bucket")
    lower = _levels(rows.join(crowded, "bucket").withColumns({"low": F.col("hash"), "high": F.col("hash")}), base + 1, HASH_BITS, _prefix)
    nodes = upper.union(lower)
    parents = nodes.filter(_splits(max_bytes)).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    final = nodes.filter(~_splits(max_bytes)).withColumn("parent", F.shiftrightunsigned("prefix", 1))
    leaves = final.filter("depth = 0").union(final.filter("depth > 0").join(parents, ["depth", "parent"]).select(*final.columns))
    directory = leaves.select("depth", "prefix", F.col("bytes").alias("shard_bytes"), F.explode(_pointers(base)).alias("bucket"))
    here = (rows["bucket"] == directory["bucket"]) & (_prefix(directory["depth"]) == directory["prefix"])
    shard = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return rows.join(directory, here).select(F.col("id").alias(id_col), F.col("bytes").alias("n_bytes"), shard.alias("shard"),
                                             "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the rows below ``path`` as Parquet, one folder ``shard=<bits>`` per shard; ids must be unique."""
    shards = assign_shards(docs, max_bytes, id_col, text_col).select(F.col(id_col).alias("__id"), F.concat(F.lit("b"), "shard").alias("shard"))
    rows = docs.drop("shard").join(shards, F.col(id_col).eqNullSafe(F.col("__id"))).drop("__id")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def _prefix(depth: Column) -> Column:
    """The first ``depth`` bits of the hash."""
    return F.call_function("shiftrightunsigned", F.col("hash"), F.lit(HASH_BITS) - depth)


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    low, high = ("low", "high") if "low" in rows.columns else ("hash", "hash")
    return rows.groupBy(*keys).agg(F.sum("bytes").alias("bytes"), F.min(low).alias("low"), F.max(high).alias("high"))


def _splits(max_bytes: int) -> Column:
    """Whether a bucket is over the limit and has more than one key."""
    return (F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))


def _levels(rows: DataFrame, first: int, last: int, prefix) -> DataFrame:
    """Sums of the buckets at every depth from ``first`` to ``last``."""
    levels = rows.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("prefix", prefix(F.col("depth")))
    return _sums(levels, "depth", "prefix")


def _pointers(base: int) -> Column:
    """The directory entries, by ``base`` bits, that lead to a bucket."""
    up, down = F.greatest(F.lit(base) - F.col("depth"), F.lit(0)), F.greatest(F.col("depth") - base, F.lit(0))
    first = F.call_function("shiftleft", F.call_function("shiftrightunsigned", F.col("prefix"), down), up)
    return F.sequence(first, first + F.call_function("shiftleft", F.lit(1).cast("bigint"), up) - 1)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, with 64 MiB of text per shard at most."""
    return assign_shards(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
