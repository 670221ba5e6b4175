"""Arrow helpers for tasks: bounded slices of a batch and whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], text: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text (one row at least).

    Yields the rows, their text bytes end to end and the row offsets, so that
    a task's working memory doesn't depend on how many rows Spark batches.
    """
    for batch in batches:
        data, offsets = string_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield (batch.slice(start, end - start), data[offsets[start]: offsets[end]],
                   offsets[start: end + 1] - offsets[start])
            start = end


def text_stretches(batches: Iterable[pa.RecordBatch], text: str, overlap: int,
                   limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Like :func:`text_slices`, but a text of more than ``limit`` bytes comes in stretches of that size.

    Each stretch also holds the next ``overlap`` bytes, and its place in the
    text comes last.
    """
    for rows, data, offsets in text_slices(batches, text, limit):
        if len(data) <= limit:
            yield rows, data, offsets, 0
            continue
        for at in range(0, max(len(data) - overlap, 1), limit):
            piece = data[at: at + limit + overlap]
            yield rows, piece, np.array([0, len(piece)]), at


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``key`` so that no group is cut between two yielded tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table.column(key).to_numpy()
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
