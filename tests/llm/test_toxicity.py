"""Toxicity scores: held-out accuracy on invented texts, and odd inputs."""

from __future__ import annotations

import random

from tallyflow.llm.toxicity import fit_toxicity, score_toxicity, without_toxic

# Stems made up for the test stand in for insults; each occurs with many endings.
STEMS, ENDINGS = ["grobzik", "vlumpt", "schnurk"], ["", "a", "en", "ish", "o", "ly", "est", "um"]


def invented(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(rng.choice(["ta", "re", "mi", "lo", "shu", "an"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 300))]
        toxic = i % 4 == 0
        for _ in range(rng.randrange(2, 5) * toxic):
            words[rng.randrange(len(words))] = rng.choice(STEMS) + rng.choice(ENDINGS) + rng.choice(["", ",", "!"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_are_told_apart(spark, documents):
    known, unseen = invented(1, 400), invented(2, 120)
    labels = spark.createDataFrame([(i, c) for i, _, c in known] + [(None, 1), (5000, None)], "doc_id bigint, toxic int")
    model = fit_toxicity(documents([(i, t) for i, t, _ in known] + [(5000, "x"), (5001, None)]), labels)
    odd = [(900, None), (901, ""), (902, " \n"), (903, "ta " * 50_000)]
    docs = documents([(i, t) for i, t, _ in unseen] + odd)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 124
    right = sum((scores[i] >= 0.7) == bool(c) for i, _, c in unseen)
    assert right >= 117
    assert all(scores[i] < 0.7 for i, _ in odd)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.7}


def test_without_examples_nothing_is_toxic(spark, documents):
    model = fit_toxicity(documents([(1, "a b")]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.score for r in score_toxicity(documents([(1, "a b"), (2, None)]), model).collect()] == [0.0, 0.0]
    assert score_toxicity(documents([]), model).count() == 0
