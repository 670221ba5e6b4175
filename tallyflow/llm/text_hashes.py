"""64-bit hashes of words, word shingles and byte windows, for many texts at once.

A prefix sum of ``value(byte) * BASE**position`` (modulo 2**64) gives the hash
of any substring from two look-ups, so whole slices of a corpus are hashed
with a few vector operations instead of a Python call per word.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_WORDS = 5
# Bytes hashed at a time, which bounds working memory to a few MB however long a text is.
STRETCH = 1 << 18
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]``; equal spans have equal hashes wherever they lie."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row, with A-Z lower-cased, and the number of words per row.

    Words are runs of bytes other than space and the controls 9 to 13.
    """
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    words = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(end, start[first] + STRETCH, "right")), first + 1)
        low, some = int(start[first]), slice(first, last)
        words[some] = span_hash(prefix_sums(lower[low: int(end[last - 1])]), start[some] - low, end[some] - low)
        first = last
    return words, np.diff(np.searchsorted(start, offsets, "left"))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words (five at most) as sorted hashes, end to end, and their number per row.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    words, counts = word_hashes(data, offsets)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS[:size]):
        hashes += words[k: k + len(hashes)] * factor
    hashes = mix(hashes)
    sets = []
    for first, count in zip(firsts[:-1].tolist(), counts.tolist()):
        if count >= size:
            sets.append(np.unique(hashes[first: first + count - size + 1]))
        elif count:
            sets.append(mix((words[first: first + count] * _WORD_FACTORS[:count]).sum(keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.array([len(s) for s in sets], np.int64)
