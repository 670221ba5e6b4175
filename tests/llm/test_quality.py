"""Quality scores: held-out accuracy on invented texts, and the pull of a site's record."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm.quality import fit_quality, score_quality


def invented(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(rng.choice(["ta", "re", "mi", "lo"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 200))]
        rows.append((i, " | ".join(words) if i % 3 == 0 else " ".join(words) + ".", int(i % 3 != 0)))
    return rows


def test_unseen_texts_are_told_apart(spark, documents):
    labels = spark.createDataFrame([(i, g) for i, _, g in invented(1, 200)], "doc_id bigint, quality int")
    weights = fit_quality(documents([(i, t) for i, t, _ in invented(1, 200)]), labels)
    unseen = invented(2, 90)
    docs = documents([(i, t) for i, t, _ in unseen] + [(900, None), (901, "")])
    scores = {r.doc_id: r.score for r in score_quality(docs, weights, F.col("source"), F.col("lang")).collect()}
    assert len(scores) == 92 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(g) for i, _, g in unseen) >= 88


def test_sites_with_few_documents_stay_near_the_global_rate(spark):
    good, bad = "fine words here.", "a | b | c"
    rows = [(i, bad, "bad", "x") for i in range(200)] + [(i, good, "good", "x") for i in range(200, 400)] + [(400, bad, "small", "x"), (401, good, None, None)]
    weights = np.zeros(12)
    weights[5], weights[11] = -8.0, 1.0
    got = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, "doc_id bigint, text string, site string, path string"), weights,
                                              F.col("site"), F.col("path")).collect()}
    assert len(got) == 402 and got[0].path_rate < got[400].path_rate < got[200].path_rate
    assert got[0].score < got[0].evidence and got[200].score > got[200].evidence


def test_without_labels_or_rows(spark, documents):
    empty = spark.createDataFrame([], "doc_id bigint, quality int")
    assert fit_quality(documents([(1, "a")]), empty) is None
    assert score_quality(documents([]), None, F.col("source"), F.col("lang")).count() == 0
    assert [r.evidence for r in score_quality(documents([(1, "a")]), None, F.col("source"), F.col("lang")).collect()] == [0.5]
