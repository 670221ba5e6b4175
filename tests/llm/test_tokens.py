"""Encoding against the tokenizers library, and packing against what it must keep."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyflow.llm.bpe import BytePairCodec, default_vocabulary, encode_texts
from tallyflow.llm.packing import choose_cuts, cut_places, pack_documents

# Texts made up for the test: odd white space, signs of several scripts, special tokens and endless words.
ODD = ["", None, " ", "a  b", "x \n y\n\n z ", "It's <|endoftext|>  fine<|endoftext|>", "é中文½²　\x85\xa0\x1c.", "a" * 3000, " " * 900, "don't we'll",
       "\x00﻿‍", "Ab1 2cd, (e)!"]


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(default_vocabulary())


def invented(seed, count):
    rng = random.Random(seed)
    parts = ["the", "ing", "er", " ", "  ", "\n", "\t", "'s", "tion", "qu", "é", "ß", "中", "12", ".", "!?", "\xa0", "<|endoftext|>", "zx"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(count)]


def test_codec_equals_the_library(library):
    texts = [t or "" for t in ODD] + invented(1, 3000)
    codec = BytePairCodec(default_vocabulary())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == expected
    assert [codec.decode(i) for i in ids] == library.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(np.array([expected[6][0]])) == library.decode([expected[6][0]], skip_special_tokens=False)


def test_encoded_documents(library, documents):
    rows = list(enumerate(ODD + invented(2, 50)))
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_texts(documents(rows), default_vocabulary()).collect()}
    assert got == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows}


@pytest.mark.parametrize("rows", [list(enumerate(ODD + invented(3, 300))), [(1, "one text")], [(1, None)], []])
def test_packed_pieces_hold_every_token_once(library, documents, monkeypatch, rows):
    monkeypatch.setattr("tallyflow.llm.packing.SEGMENT_TOKENS", 3000)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(documents(rows), default_vocabulary(), size=256).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        docs[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert docs.keys() == {i for i, _ in rows}
    for i, text in rows:
        pieces = sorted(docs[i])
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [start for start, _, _ in pieces] == [0, *itertools.accumulate(len(ids) for _, ids, _ in pieces)][:-1]
        assert sum((ids for _, ids, _ in pieces), []) == whole and {n for _, _, n in pieces} == {len(whole)}
    padding = used = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces)][:-1]
        length = sum(n for _, n in pieces)
        assert length <= 256
        used += length
        padding += 0 if length & (length - 1) == 0 else 256 - length
    assert padding <= 0.05 * used + 3 * 256


def test_packing_a_million_spaces_in_a_row(library, documents):
    rows = [(1, "before"), (2, "a" + " " * 1_100_000 + "b <|endoftext|>"), (3, "after")]
    packed = defaultdict(list)
    for p in sorted(pack_documents(documents(rows, parts=1), default_vocabulary()).collect(), key=lambda p: p.start):
        packed[p.doc_id].append(p.ids)
    ids = {i: np.frombuffer(b"".join(parts), "<u4").tolist() for i, parts in packed.items()}
    assert ids == {i: [*library.encode(text, add_special_tokens=False).ids, 0] for i, text in rows}


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(4)
    for _ in range(60):
        ends = rng.random(40) < 0.3
        edges = np.unique([0, *rng.integers(1, 40, 3), 40])
        places, costs = cut_places(ends, edges, 16)

        def total(cuts):
            lengths = np.diff([places[c] for c in cuts])
            if (lengths > 16).any():
                return np.inf
            # A short sequence costs as much as a whole window of this size, so padding it is never dearer.
            return sum(16 - n for n in lengths) + sum(costs[c] for c in cuts[1:])

        chosen = np.searchsorted(places, choose_cuts(places, costs, 16)).tolist()
        inner = range(1, len(places) - 1)
        if len(inner) <= 14:
            least = min(total([0, *c, len(places) - 1]) for k in range(len(inner) + 1) for c in itertools.combinations(inner, k))
            assert total(chosen) == least
