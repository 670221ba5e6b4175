"""A caller's own merge against a plain loop, with a busy key and order values over many stretches."""

from __future__ import annotations

import random

from tallyflow.operators.reducers import reduce_groups


def longest_run(a, b):
    """Join two stretches of signs, keeping the longest run of equal ones: associative, but not commutative."""
    text = a["signs"] + b["signs"]
    return {"signs": text, "total": (a["total"] or 0) + (b["total"] or 0)}


def test_reduction_equals_a_loop(spark):
    rng = random.Random(1)
    rows = [(n * 3, None if rng.random() < 0.1 else "busy" if rng.random() < 0.6 else f"k{rng.randrange(9)}", rng.choice("+-"), rng.choice([1, 2, None])) for n in range(500)]
    expected = {}
    for seq, key, sign, total in rows:
        row = {"seq": seq, "key": key, "signs": sign, "total": total}
        expected[key] = {**expected[key], **longest_run(expected[key], row)} if key in expected else row
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "seq bigint, key string, signs string, total bigint").repartition(5)
    got = reduce_groups(shuffled, ["key"], "seq", longest_run, span=50).collect()
    assert sorted(map(tuple, got), key=str) == sorted((tuple(r.values()) for r in expected.values()), key=str)
    assert reduce_groups(shuffled.limit(0), ["key"], "seq", longest_run).count() == 0
