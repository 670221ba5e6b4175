"""Nearest vectors by inner product, through an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids per
half make a fine grid of cells.  A query visits cells in the order of its
summed products with the two centroids, which a heap yields one at a time,
until they hold the share of all vectors that the wanted recall takes; the
vectors found there are ranked by their exact products.  The sample that the
index was fitted on gives each query a floor, the last place among sampled
vectors in the cells it visits, and no cell returns vectors below that.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import group_bounds, whole_groups
from tallyflow.sources.tables import read_table

SAMPLE_VECTORS = 20_000
CELL_VECTORS = 500
MOST_CENTROIDS = 256
BLOCK_ROWS = 4000
RECALL = 0.98


@dataclass
class MultiIndex:
    """Centroids of both halves, the share of all vectors that a query must visit, and the sample with its ids."""

    first: np.ndarray
    second: np.ndarray
    share: float
    sample: np.ndarray
    sample_ids: np.ndarray
    sample_cells: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroid in either half."""
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def floors(self, ids: np.ndarray, queries: np.ndarray, visits: list[list[int]], count: int) -> np.ndarray:
        """A score that ``count`` vectors in the visited cells are known to reach, less a margin for rounding."""
        if len(self.sample) < count:
            return np.full(len(ids), -np.inf)
        seen = np.zeros((len(ids), len(self.first) * len(self.second)), bool)
        for row, cells in zip(seen, visits):
            row[cells] = True
        scores = queries @ self.sample.T
        scores[(ids[:, None] == self.sample_ids) | ~seen[:, self.sample_cells]] = -np.inf
        last = np.partition(scores, -count, 1)[:, -count]
        return last - 1e-9 * (1 + np.abs(last))

    def visits(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
        """Cells by falling summed product until they hold ``wanted`` vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        best_a, best_b = np.argsort(-a).tolist(), np.argsort(-b).tolist()
        a, b = np.sort(-a).tolist(), np.sort(-b).tolist()
        # A pair enters the heap once its left neighbour in the grid was taken, the first of a row once the row above was opened.
        heap, found, held = [(a[0] + b[0], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = best_a[i] * len(b) + best_b[j]
            if sizes[cell]:
                found.append(cell)
                held += sizes[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return found


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = RECALL) -> DataFrame:
    """The ``count`` rows of largest inner product with each row that ``queries`` selects, itself left out.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the
    smaller id; the score is the product of the vectors as given, in double
    precision.  Rows with a null id, and vectors that are null, empty, zero,
    of another length than most or that hold null or non-finite components,
    take no part.  Centroids and the visited share are fitted on at most
    ``SAMPLE_VECTORS`` rows for the given average recall, and every row is indexed.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          queries.alias("asks")).filter(F.col("id").isNotNull() & usable)
    spark, result = vectors.sparkSession, "query_id bigint, rank int, vec_id bigint, score double"
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == lengths["size"])
    total = lengths["count"]
    sample = rows.select("id", "vector", F.xxhash64("id").alias("h")).orderBy("h").limit(SAMPLE_VECTORS).select("id", "vector").toArrow()
    index = spark.sparkContext.broadcast(fit_index(sample.column("id").to_numpy(), _matrix(sample.column("vector").combine_chunks()), total, count, recall))
    celled = rows.select("id", "vector").mapInArrow(lambda b: _with_cells(b, index.value), "id bigint, vector array<double>, cell int")
    cells = len(index.value.first) * len(index.value.second)
    sizes = np.zeros(cells, np.int64)
    for cell, size in celled.groupBy("cell").count().collect():
        sizes[cell] = size
    asked = rows.filter("asks").select("id", "vector")
    # Both sides of a cell are cut into blocks of bounded size, and every pair of blocks meets in one group.
    query_blocks = -(-asked.count() // BLOCK_ROWS)
    dealt = np.maximum(-(-sizes // BLOCK_ROWS), 1)
    visits = asked.mapInArrow(lambda b: _with_visits(b, index.value, sizes, dealt, count), "id bigint, vector array<double>, floor double, cell int, block int")
    visits = visits.select("cell", "block", F.pmod(F.xxhash64("id"), F.lit(max(query_blocks, 1))).cast("int").alias("part"), "id", "vector", "floor")
    table = spark.createDataFrame(list(enumerate(dealt.tolist())), "cell int, blocks int")
    celled, blocks = celled.join(F.broadcast(table), "cell"), F.col("blocks")
    stored = celled.select("cell", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1))).alias("part"), "id", "vector", F.lit(None).cast("double").alias("floor"))
    group = F.xxhash64("cell", "block", "part")
    met = visits.union(stored).select(group.alias("grp"), "id", "vector", "floor").repartition("grp").sortWithinPartitions("grp")
    found = met.mapInArrow(lambda b: _ranked(b, count), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def fit_index(ids: np.ndarray, sample: np.ndarray, total: int, count: int, recall: float) -> MultiIndex:
    """Centroids of a sample, and the share to visit at which sample queries find their neighbours in the sample.

    Neighbours in the whole table are nearer than those in a sample, so the share errs on the safe side.
    """
    half, rng = sample.shape[1] // 2, np.random.default_rng(5)
    number = int(np.clip(round((total / CELL_VECTORS) ** 0.5), 1, min(MOST_CENTROIDS, len(sample))))
    index = MultiIndex(_centroids(sample[:, :half], number, rng), _centroids(sample[:, half:], number, rng), 1.0, sample, ids, ids)
    cells = index.sample_cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=number * len(index.second))
    needed = []
    for i in rng.permutation(len(sample))[:300]:
        scores = sample @ sample[i]
        scores[i] = -np.inf
        order = index.visits(sample[i], sizes, len(sample))
        before = np.zeros(len(sizes))
        before[order] = np.cumsum(sizes[order])
        needed.append(before[cells[np.argsort(-scores)[:count]]] / len(sample))
    index.share = float(np.quantile(np.concatenate(needed), recall))
    return index


def _centroids(points: np.ndarray, number: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), number, replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=number)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _with_cells(batches: Iterable[pa.RecordBatch], index: MultiIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cells = index.cells(_matrix(batch.column(1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], ["id", "vector", "cell"])


def _with_visits(batches: Iterable[pa.RecordBatch], index: MultiIndex, sizes: np.ndarray, blocks: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """Each query, with its floor, once for every block of every cell that it visits."""
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            rows = batch.slice(start, 100)
            queries = _matrix(rows.column(1))
            visits = [index.visits(q, sizes, max(index.share * sizes.sum(), count + 1)) for q in queries]
            floors = index.floors(rows.column(0).to_numpy(), queries, visits, count)
            cells = np.concatenate(visits).astype(np.int32)
            row = np.repeat(np.arange(len(visits)), [len(v) for v in visits])
            times = blocks[cells]
            block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(np.repeat(row, times))) for c in (*rows.columns, pa.array(floors))),
                                              pa.array(np.repeat(cells, times)), pa.array(block.astype(np.int32))], ["id", "vector", "floor", "cell", "block"])


def _ranked(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each query within each group."""
    for table in whole_groups(batches, "grp"):
        ids, floors = table.column("id").to_numpy(), table.column("floor").to_numpy()
        asks = ~np.isnan(floors)
        vectors = _matrix(table.column("vector").combine_chunks())
        bounds = group_bounds(table.column("grp").to_numpy())
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            asked = start + np.flatnonzero(asks[start:end])
            stored = start + np.flatnonzero(~asks[start:end])
            if not len(asked) or not len(stored):
                continue
            rough = vectors[asked] @ vectors[stored].T
            rough[ids[asked][:, None] == ids[stored]] = -np.inf
            # Candidates within rounding of the last place are ranked by products that are summed alike for all.
            last = np.partition(rough, -count, 1)[:, -count] if len(stored) > count else np.full(len(asked), -np.inf)
            last = np.maximum(last - 1e-9 * (1 + np.abs(last)), floors[asked])
            query, other = np.nonzero((rough >= last[:, None]) & (rough > -np.inf))
            scores = (vectors[asked[query]] * vectors[stored[other]]).sum(1)
            order = np.lexsort((ids[stored[other]], -scores, query))
            query, other, scores = query[order], other[order], scores[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            top = place < count
            yield pa.RecordBatch.from_arrays([pa.array(ids[asked[query[top]]]), pa.array(ids[stored[other[top]]]), pa.array(scores[top])],
                                             ["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)
