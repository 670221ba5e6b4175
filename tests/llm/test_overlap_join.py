"""Overlap groups against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from tallyflow.llm.overlap_join import _parts, overlap_groups, overlapping


def brute_force(rows, percent=90, size=3):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def invented(seed, groups=25):
    """Texts made up for the test: originals, chains of copies with a few words changed, and a common opening."""
    rng, rows = random.Random(seed), []
    opening = [f"o{k}" for k in range(40)]
    for g in range(groups):
        words = (opening if g % 3 == 0 else []) + [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 9, 14, 60, 150, 400]))]
        for _ in range(rng.randrange(1, 9)):
            for _ in range(rng.randrange(0, 4)):
                words = list(words)
                words[rng.randrange(len(words))] = f"x{rng.randrange(3000)}"
            rows.append((len(rows) * 7 % 1009 * 2, " ".join(words)))
    return rows


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("percent", [90, 75])
def test_groups_equal_brute_force(documents, percent):
    odd = [(5001, None), (5003, ""), (5005, " \t\n"), (5007, "Two Words"), (5009, "two\twords "), (5011, "one"), (5013, "été a b c"), (5015, "Été a b c")]
    rows = invented(1) + odd
    assert result(overlap_groups(documents(rows), percent)) == brute_force(rows, percent)


def test_large_clusters_are_searched_block_by_block(documents, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.overlap_join.INDEX_SHINGLES", 500)
    rows = invented(2, 12)
    # A long chain: each text is linked with its neighbours only.
    words = [f"c{k}" for k in range(120)]
    for k in range(30):
        words = words[:4 * k] + [f"d{k}"] + words[4 * k + 1:]
        rows.append((9001 + 2 * k, " ".join(words)))
    expected = brute_force(rows)
    assert len({expected[i][1] for i in range(9001, 9061, 2)}) == 1
    assert result(overlap_groups(documents(rows))) == expected


def test_linked_sets_always_have_an_equal_part():
    rng = np.random.default_rng(3)
    for _ in range(400):
        size = int(rng.integers(9, 300))
        whole = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        other = np.unique(np.concatenate([whole[rng.permutation(len(whole))[int(rng.integers(0, len(whole) // 9 + 1)):]]]))
        if 10 * len(other) < 9 * len(whole):
            continue
        doc, parts = _parts(np.concatenate([whole, other]), np.array([len(whole), len(other)]), 90)
        assert len(whole) == len(other) or set(parts[doc == 0]) & set(parts[doc == 1])


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    assert overlap_groups(documents([])).count() == 0
    text = " ".join(f"w{k}" for k in range(50))
    rows = overlap_groups(documents([(4, text), (4, text), (9, text + " end"), (None, text), (None, None)])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("4", "4"), ("4", "4"), ("9", "4"), ("None", "None"), ("None", "None")]


def test_search_connects_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[k:k + 50], rng.integers(0, 1 << 62, 2, dtype=np.uint64)])) for k in range(10) for _ in range(2)]
    links = {frozenset((a, b)) for a in range(20) for b in range(a) if 10 * len(np.intersect1d(sets[a], sets[b])) >= 9 * len(np.union1d(sets[a], sets[b]))}
    found = list(overlapping(sets, 90, np.ones(20, bool)))
    assert {frozenset(p) for p in found} <= links

    def groups(pairs):
        g = list(range(20))
        for a, b in pairs:
            g = [min(g[a], g[b]) if x in (g[a], g[b]) else x for x in g]
        return g
    assert groups(found) == groups(map(tuple, links))


def test_near_misses_of_a_large_group_cost_little():
    """1,000 copies of one set, each altered a little too much to be linked with another, and one link among them."""
    rng = np.random.default_rng(8)
    base = np.unique(rng.integers(0, 1 << 62, 400, dtype=np.uint64))
    sets = [np.unique(np.concatenate([rng.permutation(base)[25:], rng.integers(0, 1 << 62, 25, dtype=np.uint64)])) for _ in range(1000)]
    sets.append(np.sort(sets[700][1:]))
    began = time.process_time()
    assert {frozenset(p) for p in overlapping(sets, 90, np.ones(len(sets), bool))} == {frozenset((700, 1000))}
    assert time.process_time() - began < 5
