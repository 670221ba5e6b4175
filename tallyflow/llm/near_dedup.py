"""Near copies of documents by a chosen-path set similarity join.

Documents are compared as sets of five-word shingles.  Independent trees
branch the documents by minwise-selected shingles: a node's documents share
one selected shingle per level, and a node that is still large branches on
another one.  Two sets of similarity s meet in a tree's node of depth d with
probability s**d, so twelve trees miss a pair at 0.85 in about one case in a
hundred thousand even at depth three, and seventeen trees a pair at 0.80 in
fewer.  Small nodes are compared
exhaustively on compact signatures, and every link is confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import group_bounds, text_slices, whole_groups
from tallyflow.llm.graph import connected_components
from tallyflow.llm.text_hashes import mix, shingle_sets
from tallyflow.session import checkpointed
from tallyflow.sources.tables import read_table

DEPTH = 3
SIGNATURE = 128
NODE_ROWS = 1000
BLOCK_SHINGLES = 2_000_000
COMMON_ROWS = 8
# By the lowest percentage they serve: trees, and signature bytes that must agree.  At similarity 0.85, 109 of 128 bytes
# do on average, with a deviation of 4; at 0.80, 102 do, with a deviation of 4.5.
SETTINGS = {85: (12, 86), 80: (17, 76)}
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept``.
    A null text is empty; texts without words have no shingles and no links.
    Rows that share an id count as linked.  Rows with a null id are linked
    with nothing and kept.  ``percent`` must be 80 or more, which the
    signature test is set for.
    """
    if percent < min(SETTINGS):
        raise ValueError(f"similarities under {min(SETTINGS)} percent need a wider signature test")
    trees, agreeing = SETTINGS[max(lowest for lowest in SETTINGS if lowest <= percent)]
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = checkpointed(texts.mapInArrow(lambda batches: _signatures(batches, trees),
                                          "id bigint, n bigint, f1 bigint, f2 bigint, path array<bigint>, sig binary"))
    # Equal sets are one class, which its smallest id stands for.
    classes = checkpointed(marks.filter("n > 0 and id is not null").groupBy("f1", "f2")
                           .agg(F.min_by(F.struct("path", "sig", "n"), "id").alias("m"), F.min("id").alias("id"))
                           .select("id", "m.path", "m.sig", "m.n"))
    clusters = connected_components(_similar_signatures(classes, trees, agreeing))
    links = _confirmed(texts, classes, clusters, percent)
    joined = connected_components(links)
    keys = marks.filter("n > 0 and id is not null").groupBy("f1", "f2").agg(F.min("id").alias("first"))
    component = (keys.join(joined.withColumnRenamed("node", "first"), "first", "left")
                 .select("f1", "f2", F.coalesce("component", "first").alias("component")))
    out = (marks.select("id", "n", "f1", "f2").join(component, ["f1", "f2"], "left")
           .withColumn("component", F.when(F.col("n") > 0, F.col("component"))))
    component_id = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                      component_id.alias("component_id"), F.col("id").eqNullSafe(component_id).alias("kept"))


def _signatures(batches: Iterable[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, fingerprint of the set, the trees' paths and the signature."""
    names = ["id", "n", "f1", "f2", "path", "sig"]
    for rows, data, offsets in text_slices(batches, "text"):
        shingles, counts = shingle_sets(data, offsets)
        full = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[full]
        lows = np.zeros((rows.num_rows, SIGNATURE), np.uint64)
        prints = np.zeros((rows.num_rows, 2), np.uint64)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                lows[full, k] = np.minimum.reduceat(shingles * factor, starts)
            prints[full, 0] = np.add.reduceat(mix(shingles), starts)
            prints[full, 1] = np.add.reduceat(mix(shingles * _FACTORS[0]), starts)
        lows = mix(lows)
        path = np.zeros((rows.num_rows, trees, DEPTH), np.uint64)
        node = np.broadcast_to(np.arange(1, trees + 1, dtype=np.uint64) * _FACTORS[1], path.shape[:2])
        for level in range(DEPTH):
            path[:, :, level] = node = mix(node * _FACTORS[2] + lows[:, level * trees: (level + 1) * trees])
        path = path.reshape(-1).view(np.int64)
        at = np.arange(0, len(path) + 1, trees * DEPTH, dtype=np.int32)
        sig = (lows >> np.uint64(56)).astype(np.uint8)
        columns = [rows.column(0), pa.array(counts), *(pa.array(p.view(np.int64)) for p in np.ascontiguousarray(prints.T)),
                   pa.ListArray.from_arrays(pa.array(at), pa.array(path)), pa.array([s.tobytes() for s in sig], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)


def _similar_signatures(classes: DataFrame, trees: int, agreeing: int) -> DataFrame:
    """Links ``a, b`` that join all classes with similar signatures within a node."""
    paths = classes.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                                                       lambda t: F.slice("path", t * DEPTH + 1, DEPTH))).alias("path"))
    nodes, open_rows = [], paths.withColumn("node", F.col("path")[0])
    for level in range(DEPTH):
        size = open_rows.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        sized = open_rows.join(size, "node")
        last = level == DEPTH - 1
        nodes.append((sized if last else sized.filter(F.col("size") <= NODE_ROWS)).select("id", "node", "size"))
        if not last:
            open_rows = sized.filter(F.col("size") > NODE_ROWS).drop("size").withColumn("node", F.col("path")[level + 1])
    members = nodes[0]
    for deeper in nodes[1:]:
        members = members.union(deeper)
    signatures = classes.select("id", "sig")

    def link(groups: DataFrame) -> DataFrame:
        rows = groups.join(signatures, "id").select("grp", "id", "sig").repartition("grp").sortWithinPartitions("grp")
        return rows.mapInArrow(lambda batches: _signature_links(batches, agreeing), "a bigint, b bigint")

    return _connected_in_groups(members.select("id", F.col("node").alias("grp"), F.lit(1).alias("weight")), NODE_ROWS, link)


def _connected_in_groups(rows: DataFrame, limit: int, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a, b`` that connect the rows ``id, grp, weight`` of each group as a comparison of all of them would.

    ``link`` finds them among rows ``id, grp, asks`` of one ``grp``; pairs of
    rows that don't ask may be left out.  A group heavier than
    ``limit`` is cut into blocks with a few rows in common, over which near
    copies connect.  Only rows that stay apart from the largest component of
    their group then meet all of its blocks.
    """
    blocks = lambda weights: F.ceil(F.sum(weights) / limit).cast("int")
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    named = lambda part, *names, asks=True: part.select("id", F.xxhash64("grp", *names).alias("grp"), F.lit(asks).alias("asks"))
    rows = checkpointed(rows.join(rows.groupBy("grp").agg(blocks("weight").alias("blocks")), "grp").withColumn("block", dealt("blocks")))
    large = rows.filter("blocks > 1")
    common = large.groupBy("grp", "blocks", F.pmod(F.xxhash64("id", "grp"), F.lit(COMMON_ROWS))).agg(F.min("id").alias("id"))
    links = checkpointed(link(named(rows, "block").union(named(common.withColumn("block", each("blocks")), "block"))))
    if large.isEmpty():
        return links
    large = large.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = large.groupBy("grp", "component").count().groupBy("grp").agg(F.max(F.struct("count", "component")).alias("largest"))
    apart = checkpointed(large.join(largest, "grp").filter("component != largest.component").select("id", "grp", "weight", "blocks"))
    parts = apart.groupBy("grp").agg(blocks("weight").alias("parts"))
    asking = apart.join(parts, "grp").withColumn("part", dealt("parts")).withColumn("block", each("blocks"))
    asked = large.join(parts, "grp").withColumn("part", each("parts"))
    return links.union(link(named(asking, "part", "block").union(named(asked, "part", "block", asks=False))))


def _spanning(count: int, similar) -> Iterator[tuple[int, np.ndarray]]:
    """Walk all items that ``similar(item, others)`` links, yielding only newly reached ones per item."""
    waiting = np.arange(count)
    while len(waiting) > 1:
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            item = reached.pop()
            near = similar(item, waiting)
            if near.any():
                yield item, waiting[near]
                reached.extend(waiting[near].tolist())
                waiting = waiting[~near]


def _signature_links(batches: Iterable[pa.RecordBatch], agreeing: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "grp"):
        ids = table.column("id").to_numpy()
        sigs = np.frombuffer(b"".join(table.column("sig").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        bounds, a, b = group_bounds(table.column("grp").to_numpy()), [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = sigs[start:end]
            for item, near in _spanning(end - start, lambda i, others: (own[others] == own[i]).sum(1) >= agreeing):
                a.append(np.full(len(near), ids[start + item]))
                b.append(ids[start + near])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _confirmed(texts: DataFrame, classes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` confirmed on the full sets of the documents of each cluster."""
    clusters = clusters.select(F.col("node").alias("id"), "component").join(classes.select("id", "n"), "id")

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "grp"):
            ids, keys = table.column("id").to_numpy(), table.column("grp").to_numpy()
            sets: list[np.ndarray] = []
            for _, data, offsets in text_slices(table.to_batches(), "text"):
                shingles, counts = shingle_sets(data, offsets)
                sets.extend(np.split(shingles, np.cumsum(counts)[:-1]))
            bounds = group_bounds(keys)
            links = [pair for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                     for pair in _set_links(ids[start:end], sets[start:end], percent)]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def link(groups: DataFrame) -> DataFrame:
        rows = texts.join(groups, "id").select("grp", "id", "text")
        return rows.repartition("grp").sortWithinPartitions("grp").mapInArrow(confirm, "a bigint, b bigint")

    return _connected_in_groups(clusters.select("id", F.col("component").alias("grp"), F.col("n").alias("weight")), BLOCK_SHINGLES, link)


def _set_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    present = np.zeros(int(numbers.max()) + 1, bool)

    def similar(item: int, others: np.ndarray) -> np.ndarray:
        near = np.minimum(sizes[others], sizes[item]) * 100 >= percent * np.maximum(sizes[others], sizes[item])
        if near.any():
            some = others[near]
            present[own[item]] = True
            starts = np.cumsum(sizes[some]) - sizes[some]
            common = np.add.reduceat(present[np.concatenate([own[i] for i in some])], starts, dtype=np.int64)
            present[own[item]] = False
            near[near] = 100 * common >= percent * (sizes[some] + sizes[item] - common)
        return near

    for item, near in _spanning(len(sets), similar):
        yield from ((int(ids[item]), int(ids[other])) for other in near)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of which, and the one that stays of each group."""
    return near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
