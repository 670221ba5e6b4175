"""Byte-pair encoding and decoding by speculation and verification.

Merging a word pair by pair is slow, and mostly needless: the greedy longest
match proposes the right tokens for most words.  A token sequence is the
encoding of its word exactly when every two neighbours are compatible, that
is, when merging their joint bytes gives back the same two tokens.  So all
neighbours of all new words are checked at once against a table of known
pairs, and only the words that fail are merged in full.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import text_slices
from tallyflow.sources.tables import read_table

# The split pattern of byte-level vocabularies: contractions, words, numbers, signs and white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A new word always starts at a space before a visible character.
_UNITS = re.compile(r" (?=\S)")
CACHED_WORDS = 600_000
LONG_WORD = 200


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_of_letter()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = vocab
        self.ranks = {(vocab[as_bytes(a)], vocab[as_bytes(b)]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[as_bytes(a + b)] for a, b in pairs]
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.longest = max(map(len, vocab))
        self._split_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._units: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._compatible: dict[int, bool] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens are recognised in it, none are added."""
        parts = [self._parts(text) for text in texts]
        self._learn({unit for units in parts for unit in units if unit not in self._units})
        found = self._units.__getitem__
        out = [np.frombuffer(b"".join(map(found, units)), "<u4") for units in parts]
        if len(self._units) > CACHED_WORDS:
            self._units.clear()
            self._words.clear()
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _parts(self, text: str) -> list[str]:
        """Cut a text where its words' encodings can't depend on each other."""
        if not text:
            return []
        if self._split_special.search(text):
            units, at = [], 0
            for match in self._split_special.finditer(text):
                units += [*self._parts(text[at: match.start()]), match[0]]
                at = match.end()
            return units + self._parts(text[at:])
        first, *rest = _UNITS.split(text)
        units = [" " + unit for unit in rest]
        return [first, *units] if first else units

    def _learn(self, units: set[str]) -> None:
        words = {unit: [unit] if unit in self.special else WORDS.findall(unit) for unit in units}
        new = list({word for own in words.values() for word in own if word not in self._words})
        for word, ids in zip(new, self._encode_words(new)):
            self._words[word] = np.array(ids, "<u4").tobytes()
        for unit, own in words.items():
            self._units[unit] = b"".join(map(self._words.__getitem__, own))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        proposed = [[self.special[w]] if w in self.special else self._longest_matches(w.encode()) for w in words]
        if not proposed:
            return []
        counts = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(counts.sum()))
        # Each token with its right neighbour; a word's last token is checked on its own.
        right = np.append(flat[1:], 0) + 1
        ends = np.cumsum(counts)
        right[ends - 1] = 0
        pairs, place = np.unique(flat << 32 | right, return_inverse=True)
        good = np.fromiter(map(self._is_compatible, pairs.tolist()), bool, len(pairs))[place]
        for i in np.flatnonzero(~np.logical_and.reduceat(good, ends - counts)).tolist():
            if words[i] not in self.special:
                proposed[i] = self._merge(words[i].encode())
        return proposed

    def _longest_matches(self, word: bytes) -> list[int]:
        out, at, ids = [], 0, self.ids
        while at < len(word):
            end = min(len(word), at + self.longest)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def _is_compatible(self, pair: int) -> bool:
        known = self._compatible.get(pair)
        if known is None:
            left, right = pair >> 32, (pair & 0xFFFFFFFF) - 1
            both = [left] if right < 0 else [left, right]
            known = self._compatible[pair] = self._merge(b"".join(self.tokens[i] for i in both)) == both
        return known

    def _merge(self, word: bytes) -> list[int]:
        """Exact encoding: merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.ids[word[i: i + 1]] for i in range(len(word))]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank, none = self.ranks.get, len(self.merged)
        open_ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while open_ranks and (lowest := min(open_ranks)) < none:
            i = open_ranks.index(lowest)
            ids[i: i + 2] = [self.merged[lowest]]
            del open_ranks[i]
            if i:
                open_ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(open_ranks):
                open_ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for long words, with a heap of open pairs instead of a search per merge."""
        size, rank = len(ids), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            lowest, i, pair = heapq.heappop(heap)
            j = after[i]
            if j == size or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merged[lowest], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (r := rank((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (r, left, (ids[left], ids[right])))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def _codec(name: str) -> BytePairCodec:
    return BytePairCodec(SparkFiles.get(name))


def shipped_codec(spark: SparkSession, path: str):
    """Send a vocabulary file to the executors; the returned function gives a task its codec, loaded once per worker."""
    spark.sparkContext.addFile(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return lambda: _codec(name)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and round-trip text of every document.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers
    library's JSON format.  Returns one row per input row: the id column as it
    is, ``ids`` (as the library encodes without adding special tokens) and
    ``decoded`` (the text that the ids give back).  A null text is empty.
    """
    codec = shipped_codec(docs.sparkSession, vocabulary)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec()
        for rows, _, _ in text_slices(batches, "text"):
            ids = own.encode([t or "" for t in rows.column("text").to_pylist()])
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array(map(own.decode, ids), pa.string())],
                                             ["id", "ids", "decoded"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    encoded = encode_texts(read_table(spark, base_dir, "documents", ["doc_id", "text"]), vocabulary or default_vocabulary())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
