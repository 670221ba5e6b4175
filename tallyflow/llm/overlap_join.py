"""Documents that share most of their word n-grams, by a T-occurrence search over inverted lists.

To find the partners of a document, its shingles are looked up in an inverted
index.  Whoever overlaps enough must be on at least T of the lists.  Following
DivideSkip, the T - 1 longest lists are set aside: the short rest is merged,
which yields few candidates, and only those are looked up in the long lists by
binary search.  Shingles of a single document count for no overlap, so of many
copies of a text only those altered little have candidates at all.

An index of a whole corpus fits no machine, so documents are first dealt into
groups that no link can cross.  A set is cut into slightly more parts, by
hash ranges, than two linked sets can differ in shingles; some part
of theirs is then equal.  Documents with an equal part are chained to each
other, one row per document and part however common the part is, and each
connected group gets an index of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import group_bounds, text_slices, whole_groups
from tallyflow.llm.graph import connected_components
from tallyflow.llm.near_dedup import _connected_in_groups
from tallyflow.llm.text_hashes import mix, shingle_sets
from tallyflow.session import checkpointed
from tallyflow.sources.tables import read_table

SHINGLE_WORDS = 3
INDEX_SHINGLES = 1_000_000
SLICE_BYTES = 1 << 19
# Binary searches done at a time.
PROBES = 1 << 20
# Parts beyond those needed for one equal part.  They let a set leave its empty parts out unless it has more than this many.
SPARE_PARTS = 3
_FACTORS = np.random.default_rng(23).integers(1, 1 << 63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Set sizes at which the number of parts changes: each limit is about 1.5 times the one before.
_LIMITS = [1, 2]
while _LIMITS[-1] < 1 << 40:
    _LIMITS.append(max(_LIMITS[-1] + 1, _LIMITS[-1] * 3 // 2))
_LIMITS = np.array(_LIMITS)


def overlap_groups(docs: DataFrame, percent: int = 90, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have ``100 * intersection >= percent * union``.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links, itself included.  Words are runs of
    characters other than space and the controls 9 to 13, with A-Z
    lower-cased.  A null text is empty; texts without words have no shingles
    and no links.  Rows that share an id count as linked, rows with a null id
    are linked with nothing.  ``percent`` must be from 70 to 100.
    """
    if not 70 <= percent <= 100:
        raise ValueError("the number of parts is set for similarities from 70 to 100 percent")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = checkpointed(texts.mapInArrow(lambda batches: _marks(batches, percent, words), "id bigint, n bigint, f1 bigint, f2 bigint, parts array<bigint>"))
    known = marks.filter("n > 0 and id is not null")
    # Of equal sets, the smallest id stands for all.
    firsts = known.groupBy("f1", "f2").agg(F.min("id").alias("id"), F.min("n").alias("n"))
    groups = connected_components(_chained(known.select("id", "parts")))
    members = groups.select(F.col("node").alias("id"), F.col("component").alias("cluster")).join(firsts.select("id", "n"), "id")
    joined = connected_components(_linked(texts, checkpointed(members), percent, words))
    component = (firsts.select("f1", "f2", F.col("id").alias("node")).join(joined, "node", "left")
                 .select("f1", "f2", F.coalesce("component", "node").alias("component")))
    out = marks.select("id", "n", "f1", "f2").join(component, ["f1", "f2"], "left")
    found = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce(found, "id").alias("component_id"))


def _marks(batches: Iterable[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, fingerprint of the set and hashes of its parts."""
    for rows, data, offsets in text_slices(batches, "text", SLICE_BYTES):
        shingles, sizes = shingle_sets(data, offsets, words)
        prints = np.zeros((2, len(sizes)), np.uint64)
        full = np.flatnonzero(sizes)
        if len(full):
            starts = (np.cumsum(sizes) - sizes)[full]
            prints[0, full] = np.add.reduceat(mix(shingles), starts)
            prints[1, full] = np.add.reduceat(mix(shingles * _FACTORS[0]), starts)
        doc, parts = _parts(shingles, sizes, percent)
        at = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(sizes)))]).astype(np.int32)
        columns = [rows.column(0), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                   pa.ListArray.from_arrays(pa.array(at), pa.array(parts.view(np.int64)))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "f1", "f2", "parts"])


def _parts(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of the parts of each set, in the order of the rows.

    The number of parts follows the smaller set of a pair.  A set is cut for
    its own size and, if that asks for another number, for the smallest set
    that it could be linked with.
    """
    own = np.searchsorted(_LIMITS, sizes, "right")
    partner = np.searchsorted(_LIMITS, -(-sizes * percent // 100), "right")
    docs, hashes = [], []
    for band, chosen in ((own, sizes > 0), (partner, (sizes > 0) & (partner != own))):
        # Linked sets, the smaller of this band, differ in this many shingles at most; equal sets are found without parts.
        differ = (100 - percent) * (_LIMITS[np.minimum(band, len(_LIMITS) - 1)] - 1) // percent
        chosen = np.flatnonzero(chosen & (differ > 0))
        if not len(chosen):
            continue
        count = differ + 1 + SPARE_PARTS
        inside = np.zeros(len(sizes), bool)
        inside[chosen] = True
        doc = np.repeat(np.arange(len(sizes)), sizes)
        tokens, doc = shingles[inside[doc]], doc[inside[doc]]
        part = ((tokens >> np.uint64(32)) * count[doc].astype(np.uint64)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])]))
        name = lambda d, p: band[d].astype(np.uint64) * _FACTORS[1] + p * _FACTORS[2]
        docs.append(doc[start])
        hashes.append(mix(np.add.reduceat(mix(tokens), start) + name(doc[start], part[start])))
        filled = np.bincount(doc[start], minlength=len(sizes))
        for d in chosen[(count - filled)[chosen] > SPARE_PARTS].tolist():
            empty = np.setdiff1d(np.arange(count[d]), part[start][doc[start] == d].astype(np.int64)).astype(np.uint64)
            docs.append(np.full(len(empty), d))
            hashes.append(mix(name(np.full(len(empty), d), empty)))
    if not docs:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    doc, parts = np.concatenate(docs), np.concatenate(hashes)
    order = np.argsort(doc, kind="stable")
    return doc[order], parts[order]


def _chained(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all documents with an equal part.

    Each task first chains its own rows, so that a part which very many
    documents share takes one row per batch to the next step.
    """
    return (sets.mapInArrow(_chained_here, "part bigint, a bigint, b bigint").repartition("part").sortWithinPartitions("part")
            .mapInArrow(_chained_parts, "a bigint, b bigint"))


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.unique(np.stack([a, b])[:, a != b], axis=1)


def _chained_here(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row ``part, id, id`` per part, and links ``a, b`` of its other documents under keys that spread them."""
    for batch in batches:
        lists = batch.column("parts")
        parts = lists.flatten().to_numpy()
        ids = np.repeat(batch.column("id").to_numpy(), lists.value_lengths().to_numpy())
        if not len(parts):
            continue
        order = np.lexsort((ids, parts))
        parts, ids = parts[order], ids[order]
        bounds = group_bounds(parts)
        heads = ids[bounds[:-1]]
        a, b = _pairs(np.repeat(heads, np.diff(bounds)), ids)
        key = mix(b.astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in ((parts[bounds[:-1]], key), (heads, a), (heads, b))], ["part", "a", "b"])


def _chained_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, a, b = (c.to_numpy() for c in batch.columns)
        bounds = group_bounds(part)
        heads = a[bounds[:-1]].copy()
        if last and last[0] == part[0]:
            heads[0] = last[1]
        last = int(part[-1]), int(heads[-1])
        links = _pairs(np.concatenate([np.repeat(heads, np.diff(bounds)), a]), np.concatenate([a, b]))
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def _linked(texts: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Links ``a, b`` that connect the documents of each cluster as all its links would; one index holds a part of a large cluster."""
    several = members.groupBy("cluster").count().filter("count > 1")
    rows = members.join(several, "cluster").select("id", F.col("cluster").alias("grp"), F.col("n").alias("weight"))
    return _connected_in_groups(rows, INDEX_SHINGLES, lambda groups: _searched(texts, groups, percent, words))


def _searched(texts: DataFrame, rows: DataFrame, percent: int, words: int) -> DataFrame:
    """Links ``a, b`` found in the index of each group ``grp``, for the documents that ask."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "grp"):
            ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
            sets: list[np.ndarray] = []
            for _, data, offsets in text_slices(table.to_batches(), "text", SLICE_BYTES):
                shingles, sizes = shingle_sets(data, offsets, words)
                sets.extend(np.split(shingles, np.cumsum(sizes)[:-1]))
            bounds = group_bounds(table.column("grp").to_numpy())
            links = [(int(ids[start + a]), int(ids[start + b])) for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                     for a, b in overlapping(sets[start:end], percent, asks[start:end])]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    once = rows.groupBy("id", "grp").agg(F.max("asks").alias("asks"))
    return (texts.join(once, "id").select("grp", "id", "asks", "text").repartition("grp").sortWithinPartitions("grp")
            .mapInArrow(search, "a bigint, b bigint"))


def overlapping(sets: list[np.ndarray], percent: int, asks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of set numbers that connect every set with those it overlaps enough, for the sets that ask.

    Pairs between sets that are connected already are left out.
    """
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own = np.split(tokens, ends[:-1])
    # All inverted lists end to end, as token * sets + set: sorted, so that any list can be searched.
    index = np.sort(tokens * len(sets) + np.repeat(np.arange(len(sets)), sizes))
    starts = np.searchsorted(index, np.arange(int(tokens.max()) + 2) * len(sets))
    lengths = np.diff(starts)
    # A set has no more in common with another than its shingles that any other set has.
    shared = np.diff(np.concatenate([[0], np.cumsum(lengths[tokens] > 1)])[np.concatenate([[0], ends])])
    kinds, kind = np.unique(sizes, return_inverse=True)
    most = np.zeros(len(kinds), np.int64)
    np.maximum.at(most, kind, shared)
    needed = lambda item, others: -(-percent * (sizes[item] + others) // (100 + percent))
    group, members = np.arange(len(sets)), {n: [n] for n in range(len(sets))}
    order, hub = np.flatnonzero(asks).tolist(), None
    if asks.all():
        # Whoever is connected with one chosen set needn't ask, as all others do.  The one with the most common shingles reaches most.
        hub = int(np.argmax(np.diff(np.concatenate([[0], np.cumsum(lengths[tokens])])[np.concatenate([[0], ends])]) / np.maximum(sizes, 1)))
        order = [hub, *(n for n in order if n != hub)]
    for item in order:
        if hub not in (None, item) and group[item] == group[hub]:
            continue
        least = needed(item, kinds)
        least = least[least <= np.minimum(most, shared[item])]
        if not len(least):
            continue
        lists = own[item][lengths[own[item]] > 1]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        short, long = np.split(lists, [len(lists) - int(least.min()) + 1])
        others, common = np.unique(np.concatenate([index[starts[t]: starts[t + 1]] - t * len(sets) for t in short.tolist()]), return_counts=True)
        enough = needed(item, sizes[others])
        able = (group[others] != group[item]) & (shared[others] >= enough) & (common + len(long) >= enough)
        others, common, enough = others[able], common[able], enough[able]
        step = 1 + PROBES // (len(long) + 1)
        for at in range(0, len(others), step):
            probes = long[:, None] * len(sets) + others[at: at + step]
            found = index[np.minimum(np.searchsorted(index, probes), len(index) - 1)] == probes
            common[at: at + step] += found.sum(0)
        near = others[common >= enough]
        for label, other in zip(*(x.tolist() for x in np.unique(group[near], return_index=True))):
            yield item, int(near[other])
            low, high = sorted((label, int(group[item])), key=lambda n: len(members[n]))
            group[members[low]] = high
            members[high] += members.pop(low)


def document_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents share at least 90 percent of their three-word shingles, directly or through others."""
    return overlap_groups(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
