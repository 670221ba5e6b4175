"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import checkpointed

ROWS_PER_TASK = 100_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Nodes are 64-bit integers.
    Each task first drops the links between nodes that others of its links
    connect, so that a group linked many times over costs about one row per
    node in the steps that follow.  The rest is rewired towards
    the smallest neighbour in alternating large-star and small-star steps
    until nothing changes; every step is a grouped minimum and a join, and its
    result is written to the shared checkpoint folder, so no component is ever
    gathered in one task and a lost executor costs one step at most.
    Links with a null end and links of a node to itself are ignored.
    """
    a, b = F.col(a).cast("bigint"), F.col(b).cast("bigint")
    links = checkpointed(links.filter(a != b).select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct())
    links = checkpointed(links.coalesce(1 + links.count() // ROWS_PER_TASK).mapInArrow(_thinned, "u bigint, v bigint"))
    before = None
    while (now := _state(links)) != before:
        before = now
        # A small table in many partitions would cost more files than rows.
        tasks = 1 + now[0] // ROWS_PER_TASK
        links = links.coalesce(tasks)
        both = links.union(links.select("v", "u"))
        large = _towards_smallest(both).filter("v > u").select(F.col("m").alias("u"), "v").coalesce(tasks)
        down = large.filter("u < v").distinct().select(F.col("v").alias("u"), F.col("u").alias("v"))
        small = _towards_smallest(down).select(F.col("m").alias("u"), "v")
        tops = down.groupBy("u").agg(F.min("v").alias("m")).select(F.col("m").alias("u"), F.col("u").alias("v"))
        links = checkpointed(small.union(tops).filter("u < v").coalesce(tasks).distinct().coalesce(tasks))
    members = links.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = links.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return members.union(roots)


def _thinned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the smallest node to each other one of what the links of a task connect, for so many nodes at a time."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def stars() -> pa.RecordBatch:
        pairs = [(top(node), node) for node in list(above)]
        return pa.RecordBatch.from_pydict({"u": pa.array([u for u, v in pairs if u != v], pa.int64()), "v": pa.array([v for u, v in pairs if u != v], pa.int64())})

    for batch in batches:
        for u, v in zip(*(c.to_pylist() for c in batch.columns)):
            low, high = sorted((top(u), top(v)))
            above[high] = low
        if len(above) > 2 * ROWS_PER_TASK:
            yield stars()
            above.clear()
    yield stars()


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with m, the smallest of u and its neighbours."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(smallest, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
