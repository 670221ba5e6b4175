"""Toxicity scores from class-conditional Kneser-Ney character models.

One model learns how words of toxic texts are spelt, one those of ordinary
texts.  Both back off to the same counts, gathered from all documents, so that
expressions neither has seen often say little, while an inflected form of a
toxic stem is recognised by its spelling.  A text is judged by the difference of its two
log-likelihoods: over its whole length, and in its most toxic words, which a
long text would otherwise dilute.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import text_slices
from tallyflow.llm.logistic import fit_logistic, sigmoid
from tallyflow.session import checkpointed
from tallyflow.sources.tables import read_table

ORDER = 6
DISCOUNT = 0.75
START, END = "\x02", "\x03"
SAMPLE_TEXTS = 10_000
REJECT_FROM = 0.7
CACHED_WORDS = 600_000
_EDGES = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")
FEATURES = "words bigint, mean double, first double, second double"


@dataclass
class ToxicityModel:
    """Log-likelihood differences by n-gram and by context, and the weights that turn them into a score."""

    grams: dict[str, float]
    contexts: dict[str, float]
    weights: np.ndarray | None = None
    scale: np.ndarray | None = None
    words: dict[str, float] = field(default_factory=dict)

    def word(self, word: str) -> float:
        """Toxic minus ordinary log-likelihood of a word's spelling."""
        total = 0.0
        for gram in word_grams(word):
            known = self.grams.get(gram)
            total += self.contexts.get(gram[:-1], 0.0) if known is None else known
        return total

    def features(self, text: str) -> tuple[int, float, float, float]:
        """Number of words, their mean difference, and the two largest ones."""
        own, words = self.words, text.lower().split()
        for word in words:
            if word not in own:
                own[word] = self.word(word)
        values = np.fromiter(map(own.__getitem__, words), np.float64, len(words))
        if len(own) > CACHED_WORDS:
            own.clear()
        if not len(values):
            return 0, 0.0, 0.0, 0.0
        top = np.partition(values, -2)[-2:] if len(values) > 1 else np.array([0.0, values[0]])
        return len(values), float(values.mean()), float(top[1]), float(top[0])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of toxicity; 0 for a model that has not seen both classes."""
        if self.weights is None:
            return np.zeros(len(features))
        return sigmoid(_inputs(features, self.scale) @ self.weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from at most ``sample_texts`` labelled texts of each class, chosen by the hash of their id.

    Half of the sample trains the character models, the other half weighs
    their evidence, so that spellings learnt by heart aren't trusted too much.
    The counts that both models back off to come from every text of ``docs``,
    with or without a label; of these, only what concerns spellings of the
    sample is kept, which bounds the model.
    Rows without an id, a text or a label of 0 or 1 aren't used.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("id is not null")
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample_texts) for c in (0, 1)]
    sample = checkpointed(chosen[0].union(chosen[1]).withColumn("trains", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    grams = checkpointed(_gram_counts(texts.join(F.broadcast(sample.filter("trains")), "id", "left")))
    learnt = grams.filter("toxic + ordinary > 0")
    model = _character_models(learnt.toPandas(), _continuations(grams, learnt).toPandas())
    rows = _with_features(texts.join(F.broadcast(sample.filter("not trains")), "id"), model, ["toxic"]).toPandas()
    if rows["toxic"].nunique() == 2:
        inputs = rows[[c.split()[0] for c in FEATURES.split(", ")]].to_numpy(float)
        model.scale = np.maximum(np.abs(_inputs(inputs, None)).max(0), 1e-9)
        model.weights = fit_logistic(_inputs(inputs, model.scale), rows["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 (ordinary) to 1 (toxic): the id column and ``score``; a null text is empty."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return _with_features(texts, model, ["id"]).select(F.col("id").alias(id_col), "score")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows, unchanged, whose text scores below ``reject_from``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for rows, _, _ in text_slices(batches, text_col):
            features = np.array([own.features(t or "") for t in rows.column(text_col).to_pylist()], float).reshape(-1, 4)
            yield rows.filter(pa.array(own.score(features) < reject_from))

    return docs.mapInArrow(keep, docs.schema)


def _with_features(texts: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [*keep, *(c.split()[0] for c in FEATURES.split(", ")), "score"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for rows, _, _ in text_slices(batches, "text"):
            found = np.array([own.features(t or "") for t in rows.column("text").to_pylist()], float).reshape(-1, 4)
            columns = [rows.column(rows.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 0].astype(np.int64)), *map(pa.array, found.T[1:].copy()),
                                              pa.array(own.score(found))], names)

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.select(*keep, "text").mapInArrow(judge, f"{kinds}, {FEATURES}, score double")


def word_grams(word: str) -> list[str]:
    """The n-grams of a word's letters, without the signs around it."""
    text = START * (ORDER - 1) + _EDGES.sub("", word) + END
    return [text[i: i + ORDER] for i in range(len(text) - ORDER + 1)]


def _gram_counts(texts: DataFrame) -> DataFrame:
    """Every n-gram of all words, and how often it occurs in toxic and in ordinary texts; other texts have a null label."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[str] = set()
        for rows, _, _ in text_slices(batches, "text"):
            words: dict[int | None, Counter | set] = {1: Counter(), 0: Counter(), None: set()}
            for text, toxic in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()):
                words[toxic].update(text.lower().split())
            # Without a label only a word's existence counts, so once per task is enough.
            new = words[None] - known
            known |= new
            found = dict.fromkeys(chain.from_iterable(map(word_grams, new)), (0, 0))
            for word in words[1].keys() | words[0].keys():
                toxic, ordinary = words[1][word], words[0][word]
                for gram in word_grams(word):
                    before = found.get(gram, (0, 0))
                    found[gram] = before[0] + toxic, before[1] + ordinary
            if len(known) > CACHED_WORDS:
                known.clear()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c, pa.int64()) for c in zip(*found.values()))],
                                                 ["gram", "toxic", "ordinary"])

    return (texts.select("text", "toxic").mapInArrow(count, "gram string, toxic bigint, ordinary bigint")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _continuations(grams: DataFrame, learnt: DataFrame) -> DataFrame:
    """Lower-order counts of Kneser-Ney for each shorter ending of the ``learnt`` n-grams.

    ``seen`` is the number of different letters before the ending, ``total``
    and ``kinds`` are the sum of ``seen`` and the number of endings that
    differ from it in the last letter only.
    """
    endings = lambda rows, first, last: rows.select(F.explode(F.transform(
        F.sequence(F.lit(first), F.lit(last)), lambda n: F.substring(F.col("gram"), F.lit(ORDER + 1) - n, n))).alias("tail")).distinct()
    tails = (endings(grams, 2, ORDER).groupBy(F.expr("substring(tail, 2)").alias("tail")).agg(F.count("*").alias("seen"))
             .withColumn("context", F.expr("left(tail, char_length(tail) - 1)")))
    contexts = tails.groupBy("context").agg(F.sum("seen").alias("total"), F.count("*").alias("kinds"))
    return tails.join(endings(learnt, 1, ORDER - 1), "tail").join(contexts, "context").select("tail", "seen", "total", "kinds")


def _character_models(counts: pd.DataFrame, tails: pd.DataFrame) -> ToxicityModel:
    """Kneser-Ney probabilities of both classes, kept as the logarithms of their ratio."""
    if counts.empty:
        return ToxicityModel({}, {})
    counts = counts.set_index("gram")
    shared = _shared_backoff(counts.index, tails.set_index("tail"))
    context = counts.index.str[:-1]
    logs, backoff = {}, {}
    for name in ("toxic", "ordinary"):
        own = counts[name]
        total = own.groupby(context).sum()
        kinds = (own > 0).groupby(context).sum()
        # A context that the class has never seen leaves everything to the shared counts.
        left = pd.Series(np.where(total > 0, DISCOUNT * kinds / total.clip(lower=1), 1.0), total.index)
        p = (own - DISCOUNT).clip(lower=0).to_numpy() / total.clip(lower=1)[context].to_numpy() + left[context].to_numpy() * shared
        logs[name], backoff[name] = np.log(p), np.log(left)
    grams = dict(zip(counts.index, (logs["toxic"] - logs["ordinary"]).tolist()))
    return ToxicityModel(grams, (backoff["toxic"] - backoff["ordinary"]).to_dict())


def _shared_backoff(grams: pd.Index, tails: pd.DataFrame) -> np.ndarray:
    """For each n-gram, the probability of its last letter after one letter less, from the continuation counts of all texts."""
    p = 1 / tails.loc[grams.str[-1], "kinds"].to_numpy()
    for length in range(1, ORDER):
        seen, total, kinds = tails.loc[grams.str[-length:], ["seen", "total", "kinds"]].to_numpy(float).T
        p = (seen - DISCOUNT + DISCOUNT * kinds * p) / total
    return p


def _inputs(features: np.ndarray, scale: np.ndarray | None) -> np.ndarray:
    """Columns of the logistic model: mean difference, top words, their excess, text length and a constant."""
    words, mean, first, second = features.T
    columns = np.stack([mean, first, second, np.maximum(second - 3, 0), np.log1p(words), np.ones(len(features))], 1)
    return columns if scale is None else columns / scale


def held_out(doc_id: Column) -> Column:
    """The third of all ids that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_document_toxicity(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """The model of the labelled documents that aren't held out."""
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).filter(~held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, base_dir, "documents", ["doc_id", "text"]), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not learnt from the held-out third."""
    scored = score_toxicity(read_table(spark, base_dir, "documents", ["doc_id", "text"]), fit_document_toxicity(spark, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
