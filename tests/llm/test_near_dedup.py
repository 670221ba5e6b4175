"""Near copies: components against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from tallyflow.llm.graph import _thinned, connected_components
from tallyflow.llm.near_dedup import _connected_in_groups, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            union = len(sets[a] | sets[b])
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * union:
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def invented(seed=3, groups=25):
    """Texts made up for the test: originals with copies that have a few words changed."""
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(4000)}"
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    return rows


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_equal_brute_force(documents):
    odd = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "Two Words"), (1004, "two\twords "), (1005, "two words more"),
           (1006, "Été été a b c d"), (1007, "été été a b c d"), (1008, "é b c")]
    rows = invented() + odd
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_a_lower_similarity_links_more(documents):
    rows = invented(seed=7)
    expected = brute_force(rows, 80)
    assert expected != brute_force(rows)
    assert result(near_duplicates(documents(rows), percent=80)) == expected


def test_large_nodes_are_split_without_losing_links(documents, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.near_dedup.NODE_ROWS", 4)
    monkeypatch.setattr("tallyflow.llm.near_dedup.BLOCK_SHINGLES", 700)
    rows = invented(seed=5, groups=12)
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_a_large_group_makes_few_rows(spark):
    """300 rows alike, one like a single one of them, and two like each other, in blocks of about 20."""
    alike = "(l.id < 300 and r.id < 300) or (l.id = 17 and r.id = 900) or (l.id = 901 and r.id = 902)"
    met = []

    def link(groups):
        met.append(groups.count())
        return groups.alias("l").join(groups.alias("r"), "grp").where(f"l.id < r.id and ({alike})").selectExpr("l.id as a", "r.id as b")

    rows = spark.createDataFrame([(n, 1, 1) for n in [*range(300), 900, 901, 902]], "id bigint, grp bigint, weight int")
    components = {r.node: r.component for r in connected_components(_connected_in_groups(rows, 20, link)).collect()}
    assert components == {**dict.fromkeys([*range(300), 900], 0), 901: 901, 902: 901}
    assert sum(met) < 3 * 303


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}


def test_a_group_linked_many_times_over_keeps_one_link_per_node():
    links = [(a, b) for a in range(60) for b in range(a + 1, 60)] + [(101, 100), (102, 101)]
    batches = [pa.RecordBatch.from_pydict({"u": [u for u, _ in part], "v": [v for _, v in part]}) for part in (links[:900], links[900:])]
    thinned = [(r["u"], r["v"]) for batch in _thinned(batches) for r in batch.to_pylist()]
    assert sorted(thinned) == [(0, n) for n in range(1, 60)] + [(100, 101), (100, 102)]
