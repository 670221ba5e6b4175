"""Repairs against a search over all edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from tallyflow.llm.conversation_repair import repair_report, repaired_conversations


def expected(rows):
    """Faults, cheapest edits and repaired turns of one conversation's rows, sorted by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserts=0):
        following = "a" if last == "u" else "u"
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def take(letter, cost, rest, turn=()):
            options.append((cost + rest[0], letter + rest[1], (*turn, *rest[2])))
        name = {"u": "user", "a": "assistant"}[following]
        if inserts < 2:
            take("I", 2, best(i, following, inserts + 1), ((name, ""),))
        if i < len(rows):
            take("D", 3, best(i + 1, last))
            _, role, text = rows[i]
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                if role[:1] == following or (role[:1] == "s" and not last):
                    take("K", extra, best(i + 1, role[:1]), ((role, text),))
                take("R", 2 + extra, best(i + 1, following), ((name, text),))
        return min(options, default=(1 << 30, "", ()))

    cost, audit, turns = best(0, "")
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{r}:{x}" for r, x in turns)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def invented(seed, count, longest):
    rng, rows = random.Random(seed), []
    for conv in range(count):
        for turn in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", " Well. \n", "cut off", "", None, "\t", "Été?"] + [f"Text {rng.randrange(99)}."] * 6)
            rows += [(conv * 3, rng.choice([turn, turn, turn, turn + 2, None]), role, text)] * rng.choice([1, 1, 1, 1, 1, 2])
    return rows


def check(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn int, role string, text string, stretch string, copy int").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == {conv: expected([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_repairs_equal_a_full_search(spark):
    check(spark, invented(1, 150, 9))


@pytest.mark.parametrize("turns", [1, 5])
def test_long_conversations_are_repaired_in_stretches(spark, monkeypatch, turns):
    monkeypatch.setattr("tallyflow.llm.conversation_repair.STRETCH_TURNS", turns)
    check(spark, invented(2, 25, 40))


def test_repaired_turns_and_an_empty_table(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [("a", 0, "assistant", "Hello."), ("a", 1, "assistant", "Again."), ("a", 2, "assistant", "Again."), (None, 0, "user", "Left out.")]
    found = repaired_conversations(spark.createDataFrame(rows, schema)).collect()
    assert [(r.conv_id, r.audit, r.cost, [tuple(t) for t in r.turns]) for r in found] == [
        ("a", "RKD", 5, [("user", "Hello."), ("assistant", "Again.")])]
    assert repair_report(spark.createDataFrame([], schema)).count() == 0
