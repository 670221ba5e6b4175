"""Quality scores that combine a document's own evidence with its site's record.

A classifier judges each text by its form.  Its evidence is averaged over all
documents of each site and of each path within a site.  How far a site is
trusted follows from its number of documents: the rate of a path is shrunk
towards its site's, and a site's towards the global rate, with a strength
estimated from how much the groups really differ (empirical Bayes).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import text_slices
from tallyflow.llm.logistic import fit_logistic, sigmoid
from tallyflow.session import checkpointed
from tallyflow.sources.tables import read_table

SAMPLE_TEXTS = 10_000
KEEP_FROM = 0.5


def text_form(text: str) -> list[float]:
    """Features of a text's form: repetition, word lengths, and shares of kinds of characters."""
    words = text.split()
    if not words:
        return [0.0] * 11 + [1.0]
    counts = Counter(words)
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, letters = raw.sum(), raw[65:91].sum() + raw[97:123].sum() + raw[128:].sum()
    repeated = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    signs = size - letters - raw[48:58].sum() - raw[9:14].sum() - raw[32]
    usual = raw[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    lines = [line for line in text.split("\n") if line]
    return [len(counts) / len(words), counts.most_common(1)[0][1] / len(words), repeated, min(size / len(words), 30) / 10,
            raw[65:91].sum() / max(letters, 1), (signs - usual) / size * 5, usual / size * 5, raw[33] / size * 5,
            raw[48:58].sum() / size, 1 - len(set(lines)) / max(len(lines), 1), np.log1p(len(words)) / 5, 1.0]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample_texts: int = SAMPLE_TEXTS) -> np.ndarray | None:
    """Weights of the text classifier from at most ``sample_texts`` labelled texts per class, by the hash of their id.

    Returns None unless there are examples of both labels, 0 and 1.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).filter("id is not null")
    chosen = [known.filter(F.col("good") == c).orderBy(F.xxhash64("id"), "id").limit(sample_texts) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "good")

    def forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array([text_form(t or "") for t in rows.column("text").to_pylist()]), rows.column("good")], ["form", "good"])

    rows = sample.mapInArrow(forms, "form array<double>, good int").toPandas()
    if rows["good"].nunique() < 2:
        return None
    return fit_logistic(np.stack(rows["form"]), rows["good"].to_numpy(float))


def score_quality(docs: DataFrame, weights: np.ndarray | None, site: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every row from 0 to 1 by its text and the record of its ``site`` and ``path``.

    Returns one row per input row: the id column, ``evidence`` (the text
    alone), ``site_rate``, ``path_rate`` and ``score``.  A null text is empty;
    null sites and paths are groups of their own.  Without weights the
    evidence is 0.5 for all.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(site.cast("string"), F.lit("")).alias("site"),
                       F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).cast("string").alias("text"))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in text_slices(batches, "text"):
            forms = np.array([text_form(t or "") for t in part.column("text").to_pylist()])
            evidence = np.full(len(forms), 0.5) if weights is None else sigmoid(forms @ weights)
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(np.clip(evidence, 1e-6, 1 - 1e-6))], ["id", "site", "path", "evidence"])

    # Read four times below, so the texts are judged once.
    judged = checkpointed(rows.mapInArrow(judge, f"id {rows.schema['id'].dataType.simpleString()}, site string, path string, evidence double"))
    paths = judged.groupBy("site", "path").agg(F.sum("evidence").alias("good"), F.count("*").alias("docs"))
    sites = paths.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("docs").alias("site_docs"))
    whole = sites.agg(F.sum("site_good") / F.sum("site_docs"), _strength("site_good", "site_docs")).first()
    rate, strength = (whole[0] or 0.5), (whole[1] or 1.0)
    sites = sites.withColumn("site_rate", (F.col("site_good") + strength * rate) / (F.col("site_docs") + strength))
    paths = paths.join(sites, "site").withColumn("path_rate", (F.col("good") + strength * F.col("site_rate")) / (F.col("docs") + strength))
    odds = lambda p: F.log(p / (1 - p))
    logit = odds(F.col("evidence")) + odds(F.col("path_rate")) - odds(F.lit(rate))
    return (judged.join(paths.select("site", "path", "site_rate", "path_rate"), ["site", "path"])
            .select(F.col("id").alias(id_col), "evidence", "site_rate", "path_rate", (1 / (1 + F.exp(-logit))).alias("score")))


def _strength(good: str, docs: str) -> Column:
    """How many documents the prior is worth: the variance within groups over that between them, from 1 to 1000."""
    rate, mean = F.col(good) / F.col(docs), F.sum(good) / F.sum(docs)
    spread = F.sum(F.col(docs) * rate * rate) / F.sum(docs) - mean * mean
    between = F.greatest(spread - mean * (1 - mean) * F.count("*") / F.sum(docs), F.lit(1e-9))
    return F.least(F.greatest(mean * (1 - mean) / between, F.lit(1.0)), F.lit(1000.0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; its source is its site, and each language of a source a path."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source", "lang"])
    weights = fit_quality(docs, read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    scored = score_quality(docs, weights, F.col("source"), F.col("lang"))
    return scored.select("doc_id", "score", (F.col("score") >= KEEP_FROM).alias("kept"), "evidence", "site_rate", "path_rate")
