"""Passages that repeat anywhere in a corpus, found exactly and removed byte by byte.

A passage is any string of ``LENGTH`` bytes.  Sorting every suffix of the
corpus would order all of its bytes; here each passage is filed under its
anchor, the 64-byte string within it that has the smallest hash.  Equal
passages have equal anchors, so passages meet only within their anchor's
class.  A text's neighbouring passages with one anchor form a block.  Blocks
that recur whole need no further look, which settles the inside of long
repeats with one row per block; only the distinct blocks of a shared anchor
are read again to compare their passages one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import string_bytes, text_slices, text_stretches, whole_groups
from tallyflow.llm.text_hashes import prefix_sums, span_hash
from tallyflow.session import new_run_dir, remove_written, written
from tallyflow.sources.tables import read_table

LENGTH = 200
ANCHOR = 64
ANCHOR_BLOCKS = 2000
# Bytes hashed at a time, which take about 200 times as much memory.
STRETCH_BYTES = 1 << 18


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte covered by a 200-byte string that also starts anywhere else.

    Returns one row per input row: the id, ``n_bytes``, ``spans`` (the maximal
    removed runs as ``start, end`` byte offsets) and ``kept`` (the remaining
    bytes).  Texts are judged as UTF-8 bytes on the input as given; passages
    may overlap, and never cross from one text to the next.  A null text is
    empty.  Different texts must have different ids; rows with a null id come
    back uncut.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (_with_runs(texts).mapInArrow(_cut, "id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_col))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with repeated passages cut out of the text, as :func:`repeated_passages` finds them.

    Characters that a cut would leave half are dropped as well.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("rest"))
    cut = _with_runs(rows).mapInArrow(_shorten, rows.schema)
    return cut.select(*[F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns])


def _with_runs(texts: DataFrame) -> DataFrame:
    """The rows with ``runs``, their passages that start elsewhere too as ``start, n``.

    ``texts`` has the columns ``id`` and ``text`` first.  Blocks are written to
    the shared checkpoint folder, as several steps read them, and most go once
    those with a shared anchor are known.  Texts are
    shuffled by id once, for fetching blocks and for the result alike.
    """
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "repeats")
    known = texts.filter("id is not null")
    blocks = written(known.select("id", "text").filter(f"octet_length(text) >= {LENGTH}")
                     .mapInArrow(_blocks, "anchor bigint, block bigint, id bigint, start int, n int"), f"{folder}/blocks")
    again = blocks.filter("anchor is not null").groupBy("anchor").agg(F.count("*").alias("seen")).filter("seen > 1").select("anchor")
    found = written(blocks.join(again, "anchor").union(blocks.filter("anchor is null")), f"{folder}/found")
    remove_written(spark, f"{folder}/blocks")
    own, shared = found.filter("anchor is null").select("id", "start", "n"), found.filter("anchor is not null")
    kinds = shared.groupBy("anchor", "block").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("at"))
    whole = shared.join(kinds.filter("copies > 1").select("anchor", "block"), ["anchor", "block"]).select("id", "start", "n")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = (kinds.join(several, "anchor")
              .select("at.id", F.struct("anchor", "at.start", "at.n", (F.col("copies") == 1).alias("open"),
                                        (F.col("kinds") > ANCHOR_BLOCKS).alias("common")).alias("block"))
              .groupBy("id").agg(F.collect_list("block").alias("blocks")))
    pieces = known.join(wanted, "id").mapInArrow(_pieces, "anchor bigint, passage bigint, id bigint, start int, open boolean, piece binary")
    few = (pieces.filter("piece is not null").select("anchor", "id", "start", "open", "piece")
           .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_matches, "id bigint, start int, n int"))
    single = pieces.filter("piece is null").select("passage", "id", "start")
    common = single.groupBy("passage").agg(F.count("*").alias("copies")).filter("copies > 1").select("passage")
    many = single.join(common, "passage").select("id", "start", F.lit(1).alias("n"))
    covered = own.union(whole).union(few).union(many).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    uncut = texts.filter("id is null").withColumn("runs", F.lit(None).cast(covered.schema["runs"].dataType))
    return known.join(covered, "id", "left").union(uncut)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` neighbours, from running minima of fixed stretches."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1: width - 1 + count])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + count - 1`` of each pair, end to end."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _repeats_within(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which items have an equal hash elsewhere in their group."""
    order = np.lexsort((hashes, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    found = np.zeros(len(groups), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of passages with one anchor; rows without an anchor are repeats inside one block."""
    width = LENGTH - ANCHOR + 1
    # Where a long text is cut, a block ends: its passages still meet those with the same anchor.
    for rows, data, offsets, shift in text_stretches(batches, "text", LENGTH - 1, STRETCH_BYTES):
        sums, ids = prefix_sums(data), rows.column(0).to_numpy()
        first = np.arange(len(data) - ANCHOR + 1)
        strings = span_hash(sums, first, first + ANCHOR)
        anchors = _sliding_min(strings, width)
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))
        inside = doc[:len(anchors)] == doc[LENGTH - 1:]
        edge = np.ones(len(anchors) + 1, bool)
        edge[1:-1] = (anchors[1:] != anchors[:-1]) | (doc[1:len(anchors)] != doc[:len(anchors) - 1]) | (inside[1:] != inside[:-1])
        bounds = np.flatnonzero(edge)
        start, end = bounds[:-1], bounds[1:]
        # A block can repeat itself only if its anchor occurs near both of its ends.
        twice = (np.logical_or.reduceat(strings[:len(anchors)] == anchors, start)
                 & np.logical_or.reduceat(strings[width - 1:] == anchors, start))[inside[start]]
        start, end = start[inside[start]], end[inside[start]]
        at = _ranges(start[twice], (end - start)[twice])
        block = np.repeat(np.arange(twice.sum()), (end - start)[twice])
        flags = np.zeros(len(anchors), bool)
        flags[at[_repeats_within(block, span_hash(sums, at, at + LENGTH))]] = True
        # Runs end with their text, as its last 199 bytes start no passage.
        own, own_end = _runs(flags)
        place = np.concatenate([start, own])
        size = np.concatenate([end - start, own_end - own]).astype(np.int32)
        none = np.arange(len(place)) >= len(start)
        keys = [np.concatenate([k, np.zeros(len(own), np.uint64)]).view(np.int64)
                for k in (anchors[start], span_hash(sums, start, end + LENGTH - 1))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0], mask=none), pa.array(keys[1], mask=none), pa.array(ids[doc[place]]),
             pa.array((place - offsets[doc[place]] + shift).astype(np.int32)), pa.array(size)], ["anchor", "block", "id", "start", "n"])


def _requests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes, dict]]:
    for batch in batches:
        ids, blocks = batch.column("id").to_pylist(), batch.column("blocks")
        data, offsets = string_bytes(batch.column("text"))
        for i, doc in enumerate(ids):
            text = data[offsets[i]: offsets[i + 1]]
            for block in blocks[i].as_py():
                yield doc, text[block["start"]: block["start"] + block["n"] + LENGTH - 1], block


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each requested block, or the hash of each of its passages if its anchor is very common."""
    schema = pa.schema([("anchor", pa.int64()), ("passage", pa.int64()), ("id", pa.int64()), ("start", pa.int32()),
                        ("open", pa.bool_()), ("piece", pa.binary())])
    for batch in batches:
        rows = []
        for doc, piece, block in _requests([batch]):
            if block["common"]:
                at = np.arange(block["n"])
                hashes = span_hash(prefix_sums(piece), at, at + LENGTH).view(np.int64).tolist()
                rows += [(None, h, doc, block["start"] + i, None, None) for i, h in enumerate(hashes)]
            else:
                rows.append((block["anchor"], None, doc, block["start"], block["open"], piece.tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages in blocks that occur once which another block of their anchor has too."""
    for table in whole_groups(batches, "anchor"):
        for part in _parts(table):
            data, offsets = string_bytes(part.column("piece").combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
            counts = np.diff(offsets) - LENGTH + 1
            at, row = _ranges(offsets[:-1], counts), np.repeat(np.arange(len(counts)), counts)
            hashes = span_hash(prefix_sums(data), at, at + LENGTH)
            found = _repeats_within(part.column("anchor").to_numpy()[row], hashes) & part.column("open").to_numpy()[row]
            flags = np.zeros(len(data), bool)
            flags[at[found]] = True
            start, end = _runs(flags)
            row = np.searchsorted(offsets, start, "right") - 1
            starts = part.column("start").to_numpy()[row] + start - offsets[row]
            yield pa.RecordBatch.from_arrays([pa.array(part.column("id").to_numpy()[row]), pa.array(starts.astype(np.int32)),
                                              pa.array((end - start).astype(np.int32))], ["id", "start", "n"])


def _parts(table: pa.Table, rows: int = ANCHOR_BLOCKS) -> Iterator[pa.Table]:
    """Cut a table of whole groups into smaller ones, also between groups."""
    keys, start = table.column("anchor").to_numpy(), 0
    while start < len(keys):
        end = min(start + rows, len(keys))
        end = end if end == len(keys) else int(np.searchsorted(keys, keys[end], "left"))
        end = end if end > start else int(np.searchsorted(keys, keys[start], "right"))
        yield table.slice(start, end - start)
        start = end


def _shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their covered runs, other columns as they are."""
    for rows, data, offsets in text_slices(batches, "text"):
        texts = rows.column("text").to_pylist()
        for i, runs in enumerate(rows.column("runs").to_pylist()):
            if runs:
                text = data[offsets[i]: offsets[i + 1]]
                texts[i] = "".join(text[a:b].tobytes().decode("utf-8", "ignore") for a, b in zip(*_runs(~_gone(len(text), runs))))
        yield rows.set_column(1, "text", pa.array(texts, rows.schema.field("text").type)).drop_columns(["runs"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the covered runs of each text and take them out."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for rows, data, offsets in text_slices(batches, "text"):
        spans, kept = [], []
        for i, runs in enumerate(rows.column("runs").to_pylist()):
            text = data[offsets[i]: offsets[i + 1]]
            gone = _gone(len(text), runs or [])
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(*_runs(gone))] if runs else [])
            kept.append(text[~gone].tobytes() if runs else text.tobytes())
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(offsets)), pa.array(spans, pa.list_(span)),
                                          pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


def _gone(size: int, runs: list[dict]) -> np.ndarray:
    """Which bytes of a text the passages of the runs cover."""
    gone = np.zeros(size, bool)
    for run in runs:
        gone[run["start"]: run["start"] + run["n"] + LENGTH - 1] = True
    return gone


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left without it."""
    cut = repeated_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
