"""Vector search against a full ranking, on invented vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def search(spark, rows):
    return nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0).collect()


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.vector_search.CELL_VECTORS", 50)
    monkeypatch.setattr("tallyflow.llm.vector_search.BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]
    odd = [(10_000, None, 1), (10_020, [], 1), (10_040, [0.0] * 16, 1), (10_060, [float("nan")] * 16, 1), (10_080, [None] + [1.0] * 15, 1), (10_100, [1.0], 1)]
    found = search(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd)
    exact, hits = vectors.astype(float), 0
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 3000, 20))
    for query, rows in by_query.items():
        scores = (exact * exact[query]).sum(1)
        assert [r.rank for r in rows] == list(range(1, 21)) and all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in rows)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        hits += len({r.vec_id for r in rows} & set(order))
    assert hits >= 0.9 * 20 * len(by_query)


def test_small_tables_are_ranked_whole(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 5.0], 0), (2, [1.0, -5.0], 0), (20, [-1.0, 0.0], 0), (None, [9.0, 9.0], 0)]
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in search(spark, rows)} == {
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 20, -1.0), (20, 1, 0, -1.0), (20, 2, 1, -1.0), (20, 3, 2, -1.0)}
    assert search(spark, []) == [] and search(spark, [(0, [1.0], 0)]) == []
