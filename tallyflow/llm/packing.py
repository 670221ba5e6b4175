"""Packing tokenised documents into training sequences, in order and with little padding.

Documents are laid end to end and cut into windows.  Dynamic programming over
the document and sentence ends chooses the cuts with the least padding plus
penalties for truncated texts.  As padding is linear in the cut's place, the
best start of a window is the smallest of a sliding range, which a monotone
queue holds ready, so that the work is linear in the number of sentences.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm.batches import text_slices
from tallyflow.llm.bpe import WORDS, byte_of_letter, default_vocabulary
from tallyflow.sources.tables import read_table

END_OF_DOCUMENT = 0
# Costs in tokens of padding: cutting a document between sentences, within one, and starting a short sequence.
SENTENCE_CUT, WORD_CUT, SHORT_SEQUENCE = 4, 32, 16
SEGMENT_TOKENS = 400_000
PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, a power of two.

    A document is its token ids followed by id 0; a null text has only that.
    A sequence is padded to ``size`` unless its length is a power of two.
    Returns one row per piece of a document: the id column as it is,
    ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    within that sequence.  Each partition is packed on its own in the order
    of its rows, so nothing is shuffled, and repeated rows are packed as often
    as they occur.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(lambda batches: _packed(batches, name, size), f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary's encoder, and which of its tokens end a sentence."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_of_letter()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n", "。".encode()))]] = True
    return tiktoken.Encoding(name, pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special), ends


@lru_cache(maxsize=2)
def _patient_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(SparkFiles.get(name))


def _token_ids(text: str, name: str) -> list[int]:
    """Ids of a text; tiktoken's split gives up on about a million white-space characters in a row, the slower library doesn't."""
    try:
        return _tokenizer(name)[0].encode(text, allowed_special="all")
    except ValueError:
        return _patient_tokenizer(name).encode(text, add_special_tokens=False).ids


def _packed(batches: Iterable[pa.RecordBatch], name: str, size: int) -> Iterator[pa.RecordBatch]:
    packer = Packer(_tokenizer(name)[1], size, TaskContext.get().partitionId() << 40)
    kind = None
    for rows, _, _ in text_slices(batches, "text"):
        kind = rows.schema.field("id").type
        for doc, text in zip(rows.column("id").to_pylist(), rows.column("text").to_pylist()):
            ids = _token_ids(text, name) if text else []
            packer.add(doc, np.array([*ids, END_OF_DOCUMENT], "<u4"))
            if packer.tokens >= SEGMENT_TOKENS:
                yield packer.flush(kind)
    if packer.tokens:
        yield packer.flush(kind, last=True)


class Packer:
    """Packs a stream of documents segment by segment; a segment's last window opens the next one."""

    def __init__(self, ends: np.ndarray, size: int, first_sequence: int) -> None:
        self.ends, self.size, self.sequence, self.tokens = ends, size, first_sequence, 0
        self.parts: list[tuple[object, int, int, np.ndarray]] = []

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.parts.append((doc, 0, len(ids), ids))
        self.tokens += len(ids)

    def flush(self, kind: pa.DataType, last: bool = False) -> pa.RecordBatch:
        """Pieces of all windows but the open last one, or of all if this is the end."""
        flat = np.concatenate([p[3] for p in self.parts])
        edges = np.concatenate([[0], np.cumsum([len(p[3]) for p in self.parts])])
        cuts = choose_cuts(*cut_places(self.ends[flat], edges, self.size), self.size)
        if last:
            cuts = _without_padding(cuts, self.size)
        else:
            cuts = cuts[:-1]
        bounds = np.union1d(cuts, edges[edges < cuts[-1]])
        begin, end = bounds[:-1], bounds[1:]
        part, window = (np.searchsorted(a, begin, "right") - 1 for a in (edges, cuts))
        inner = np.array([p[1] for p in self.parts])[part] + begin - edges[part]
        raw = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(flat)])
        columns = [pa.array([self.parts[i][0] for i in part], kind), pa.array(inner), pa.array(end - begin), raw,
                   pa.array(np.array([p[2] for p in self.parts])[part]), pa.array(window + self.sequence), pa.array(begin - cuts[window])]
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(edges, cuts[-1], "right")) - 1
        left = self.parts[rest:]
        if left:
            doc, start, total, ids = left[0]
            done = int(cuts[-1] - edges[rest])
            left[0] = (doc, start + done, total, ids[done:])
        self.parts, self.tokens = left, int(edges[-1] - cuts[-1])
        return pa.RecordBatch.from_arrays(columns, ["id", *(c.split()[0] for c in PIECES.split(", "))])


def cut_places(sentence_ends: np.ndarray, edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may be cut, and what each cut costs: document ends, sentence ends, and within long sentences."""
    cost = np.full(len(sentence_ends) + 1, -1)
    cost[1:][sentence_ends] = SENTENCE_CUT
    cost[edges] = 0
    places = np.flatnonzero(cost >= 0)
    step = size // 8
    extra = [np.arange(places[i] + step, places[i + 1], step) for i in np.flatnonzero(np.diff(places) > step)]
    if extra:
        cost[np.concatenate(extra)] = WORD_CUT
        places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> np.ndarray:
    """The cuts, first and last place included, of least padding and penalties with windows of at most ``size``."""
    short: dict[int, list[int]] = {}
    for length in (size // 2, size // 4, size // 8):
        before = np.searchsorted(places, places - length)
        for j in np.flatnonzero(places[before] == places - length).tolist():
            short.setdefault(j, []).append(int(before[j]))
    at, cost = places.tolist(), costs.tolist()
    best, back = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], 0)])
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - size:
            queue.popleft()
        least, start = queue[0]
        least += size - place
        for i in short.get(j, ()):
            if best[i] + SHORT_SEQUENCE < least:
                least, start = best[i] + SHORT_SEQUENCE, i
        best[j], back[j] = least + cost[j], start
        value = best[j] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return places[chosen[::-1]]


def _without_padding(cuts: np.ndarray, size: int) -> np.ndarray:
    """Split the stream's last window into powers of two where that costs less than padding it."""
    left = int(cuts[-1] - cuts[-2])
    powers = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
    if len(powers) > 1 and size - left > WORD_CUT * (len(powers) - 1):
        return np.concatenate([cuts[:-1], cuts[-2] + np.cumsum(powers)])
    return cuts


def document_sequences(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]), vocabulary or default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
