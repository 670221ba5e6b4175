"""Repeated passages against a comparison of every 200-byte string, on invented texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from tallyflow.llm.repeats import _blocks, repeated_passages


def brute_force(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        edges = [k for k in range(len(t) + 1) if (k > 0 and gone[k - 1]) != (k < len(t) and gone[k])]
        out[i] = (len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g))
    return out


def invented(seed=1):
    """Texts made up for the test: random words with shared passages, loops and small changes."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["ab", "é", "word", "x", "longer"]) + str(rng.randrange(999)) for _ in range(n))
    shared = [text(n) for n in (30, 45, 60, 200)]
    rows = [text(rng.randrange(5, 150)) + rng.choice(shared) + text(rng.randrange(0, 90)) for _ in range(40)]
    rows += [shared[3], shared[3], shared[3][:-1], "x" + shared[3][1:], "a" * 199, "a" * 200, "a" * 201, "b" * 900,
             "abcdefg" * 60, text(90) + "xyz" * 100 + text(40), "", None, "short", "c" * 200]
    line = "A common line of more than sixty-four bytes, which is followed by something else each time. "
    rows += [text(25) + line + text(25) for _ in range(30)]
    return [(i * 2, t) for i, t in enumerate(rows)]


def result(df):
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in df.collect()}


def test_cuts_equal_brute_force(documents):
    rows = invented()
    assert result(repeated_passages(documents(rows))) == brute_force(rows)


def test_very_common_anchors_are_compared_passage_by_passage(documents, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.repeats.ANCHOR_BLOCKS", 3)
    rows = invented(seed=2)
    assert result(repeated_passages(documents(rows))) == brute_force(rows)


def test_empty_table(documents):
    assert repeated_passages(documents([])).count() == 0


def test_long_texts_are_hashed_in_stretches(documents, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.repeats.STRETCH_BYTES", 300)
    rows = invented(seed=3)
    assert result(repeated_passages(documents(rows))) == brute_force(rows)


def test_a_very_long_text_takes_little_memory(documents):
    rng = random.Random(6)
    passage = bytes(rng.randrange(97, 123) for _ in range(5000)).decode()
    own = "".join(f"{n:x}." for n in range(3_100_000))
    text = own[:9_000_000] + passage + own[9_000_000:]
    batch = pa.record_batch({"id": pa.array([1]), "text": pa.array([text])})
    tracemalloc.start()
    blocks = sum(b.num_rows for b in _blocks([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 20_000_000 and blocks > 100_000 and peak < 120_000_000
    found = result(repeated_passages(documents([(1, text), (2, passage), (3, "short")])))
    assert found[1] == (len(text), [(9_000_000, 9_005_000)], own.encode()) and found[2][2] == b""
