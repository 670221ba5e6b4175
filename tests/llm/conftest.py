"""Helpers of the tests: building small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table, with columns beyond those the operators need, from (doc_id, text) pairs."""
    def build(rows, parts=3):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
        full = [(i, t, None, "hot", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, schema).repartition(parts)
    return build
