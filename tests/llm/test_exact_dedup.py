"""Exact copies against a plain grouping of small tables."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallyflow.llm.exact_dedup import exact_duplicates, misra_gries


@pytest.mark.parametrize("slots", [2, 4096])
def test_marks_equal_a_plain_grouping(documents, monkeypatch, slots):
    monkeypatch.setattr("tallyflow.llm.exact_dedup.frequent_digests.__defaults__", (slots,))
    texts = ["same"] * 40 + ["", None, " ", "Same", "same ", "é", "é"] + ["pair"] * 2 + [f"text {i}" for i in range(20)]
    rows = [((i * 37) % 101, t) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(documents(rows)).collect()} == expected


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_summary_names_every_frequent_value():
    values = ([b"a"] * 5 + [b"b"] * 3 + [str(i).encode() for i in range(10)]) * 8
    batches = [pa.record_batch({"digest": pa.array(values[i:i + 11], pa.binary())}) for i in range(0, len(values), 11)]
    found = {k: v for b in misra_gries(batches, 6) for k, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist())}
    exact = Counter(values)
    assert len(found) <= 6 and all(exact[k] - len(values) / 7 <= found.get(k, 0) <= exact[k] for k in exact)
