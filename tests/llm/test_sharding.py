"""Shards: limits, prefixes and completeness on small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tallyflow.llm.sharding import assign_shards, write_shards


@pytest.mark.parametrize("limit", [300, 5_000, 10**9])
def test_shards_fit_and_are_as_few_as_splitting_allows(documents, limit):
    rows = [(i, "é" * (i % 40)) for i in range(400)] + [(1000, "x" * 4000), (1001, None), (1002, "")]
    got = assign_shards(documents(rows), limit).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in got) == sorted((i, len((t or "").encode())) for i, t in rows)
    total, count = defaultdict(int), defaultdict(int)
    for r in got:
        assert len(r.shard) == r.depth
        for depth in range(r.depth + 1):
            total[r.shard[:depth]] += r.n_bytes
            count[r.shard[:depth]] += 1
    for shard in {r.shard for r in got}:
        assert total[shard] <= limit or count[shard] == 1
        assert not shard or total[shard[:-1]] > limit
    assert all(r.shard_bytes == total[r.shard] for r in got)


def test_empty_table_and_repeated_ids(documents):
    assert assign_shards(documents([])).count() == 0
    got = assign_shards(documents([(1, "abc"), (1, "abcd"), (None, "x")]), 2).collect()
    assert len(got) == 3 and len({r.shard for r in got if r.doc_id == 1}) == 1


def test_written_shards_hold_all_rows(spark, documents, tmp_path):
    rows = [(i, "word " * (i % 9)) for i in range(60)]
    write_shards(documents(rows), f"{tmp_path}/shards", 400)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == rows and back.select("shard").distinct().count() > 2
