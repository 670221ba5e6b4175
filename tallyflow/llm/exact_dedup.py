"""Exact copies: frequent digests are settled map-side, the rest by an ordinary shuffle.

One text may make up a third of a corpus.  Misra-Gries summaries of each
partition, added up, name every digest that more than 2 in ``SLOTS`` rows
share, in memory that doesn't depend on the input.  Their exact counts are
then verified and broadcast, at most ``SLOTS + 1`` rows, so that no task
gathers such a group; all other groups are small by construction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.session import checkpointed
from tallyflow.sources.tables import read_table

SLOTS = 4096


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark, of the rows with identical texts, the one with the largest id.

    Returns one row per input row: the id, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as
    empty.  Rows that repeat both text and id can't be told apart and share
    one mark; a null id stays only where its text has no other id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = checkpointed(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")))
    frequent = frequent_digests(digests, digests.count())
    winners = (digests.join(F.broadcast(frequent), "digest").groupBy("digest")
               .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"), F.lit(True).alias("frequent")))
    marked = digests.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    rest = (marked.filter("frequent is null").select("id", "digest")
            .withColumn("keep_id", F.max("id").over(same)).withColumn("group_size", F.count("*").over(same)))
    out = marked.filter("frequent").select("id", "digest", "keep_id", "group_size").union(rest)
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                      F.lower(F.hex("digest")).alias("text_sha256"))


def frequent_digests(digests: DataFrame, rows: int, slots: int = SLOTS) -> DataFrame:
    """At most ``slots + 1`` digests, among them each that over ``2 * rows / (slots + 1)`` rows share."""
    summaries = digests.select("digest").mapInArrow(lambda batches: misra_gries(batches, slots), "digest binary, seen bigint")
    return (summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
            .filter(F.col("seen") * (slots + 1) >= max(rows, 2 * (slots + 1))).select("digest"))


def misra_gries(batches: Iterable[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Counters of one partition, each too low by ``rows / (slots + 1)`` at most."""
    held = pa.table({"digest": pa.array([], pa.binary()), "seen": pa.array([], pa.int64())})
    for batch in batches:
        counts = pc.value_counts(batch.column(0).cast(pa.binary()))
        new = pa.table({"digest": counts.field("values"), "seen": counts.field("counts")})
        held = pa.concat_tables([held, new]).group_by("digest").aggregate([("seen", "sum")]).rename_columns(["digest", "seen"])
        if held.num_rows > slots:
            spare = held.sort_by([("seen", "descending")]).column("seen")[slots].as_py()
            held = held.set_column(1, "seen", pc.subtract(held.column("seen"), spare))
            held = held.filter(pc.greater(held.column("seen"), 0))
    yield from held.to_batches()


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and the copy that stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
