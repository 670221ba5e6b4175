"""From raw documents to packed training sequences.

Each stage works on what the one before kept: toxic documents go, then exact
copies, near copies and passages that repeat across documents, and the rest is
packed.  Every stage takes ``(spark, docs, base_dir)`` and returns a
DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bpe import default_vocabulary
from tallyflow.llm.exact_dedup import exact_duplicates
from tallyflow.llm.near_dedup import near_duplicates
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.repeats import without_repeats
from tallyflow.llm.toxicity import fit_document_toxicity, without_toxic
from tallyflow.session import new_run_dir, written
from tallyflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents that the model of the labelled documents finds toxic; empty texts stay."""
    return without_toxic(docs, fit_document_toxicity(spark, base_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts, and one row of it where rows repeat."""
    # Repeated ids may hold different texts, so rows are told apart by both.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), F.col("doc_id").alias("id"))
    marks = exact_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    left = rows.join(marks, ["id", "digest"], "left_anti")
    return left.dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 percent of their shingles or more."""
    return _without(docs, near_duplicates(docs, percent=80))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; ``n_chars`` follows the text."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all that is left, placed in sequences of at most 1024 tokens."""
    return pack_documents(docs, default_vocabulary())


def _without(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Drop the documents that a duplicate operator doesn't keep; rows without an id stay."""
    return docs.join(marks.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written to the shared folder and read again."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, base_dir), f"{folder}/{number}")
    return docs
