"""Filter orders against a plain replay of every order, on invented texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tallyflow.llm.filter_audit import audit_text_filters


def replay(rows, labels):
    """Run the filters one after the other over rows of (id, text, source), as a loop would."""
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > first[text]}
        fails.append({name for name, failed in tests.items() if failed})
    out = set()
    for part in {s or "" for _, _, s in rows}:
        own = [n for n, r in enumerate(rows) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = list(own)
            for step, name in enumerate(order):
                gone = [n for n in left if name in fails[n]]
                failing = [n for n in own if name in fails[n]]
                left = [n for n in left if name not in fails[n]]
                removed_by[name] += len(gone)
                steps.append((part, "".join(order), step + 1, len(left), len(gone), len(failing) - len(gone), sum(fails[n] == {name} for n in own),
                              sum(rows[n][0] in good for n in gone), sum(rows[n][0] in toxic for n in gone), name))
        out |= {(*s[:-1], removed_by[s[-1]]) for s in steps}
    return out


def invented(seed=4):
    """Texts made up for the test that fail the filters in many combinations."""
    rng, rows = random.Random(seed), []
    for i in range(160):
        words = [f"w{rng.randrange(rng.choice([30, 5000]))}" for _ in range(rng.choice([10, 49, 50, 80, 200]))]
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        text = rng.choice([" ", "\t", " \n"]).join(words) + rng.choice(["", "", " #", "|"])
        rows.append((i * 3, text, rng.choice(["a", "b", None])))
    rows += [(1000 - k, rows[k % 7][1], "a") for k in range(30)]
    rows += [(2000, None, "b"), (2001, "", None), (2002, " \n ", ""), (2003, "É" * 40, "only"), (None, rows[0][1], "a"), (None, None, None)]
    return rows + rows[3:5]


def test_every_order_equals_a_replay(spark):
    rows = invented()
    labels = [(i, i % 2, int(i % 5 == 0)) for i, _, _ in rows if i is not None and i % 3 == 0][:200] + [(None, 1, 1), (3, None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, source string, part string, row int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = [tuple(r) for r in audit_text_filters(docs, marks).collect()]
    assert len(got) == len(set(got)) and set(got) == replay(rows, labels)


def test_no_documents_and_no_failures(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_text_filters(none, labels).count() == 0
    clean = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), "s")], none.schema)
    rows = audit_text_filters(clean, labels).collect()
    assert len(rows) == 600 and {(r.kept, r.removed, r.shapley) for r in rows} == {(1, 0, 0)}
