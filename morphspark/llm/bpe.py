"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
finds those that are single tokens: one array read and one comparison. The
others start as linked bytes, and a heap joins the neighbouring pair of lowest
rank until none is left in the vocabulary. Decoding gathers token bytes.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from morphspark.llm.frames import table

#: Split pattern of the byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space is the Unicode property here, without the ASCII separators 1C to 1F.
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
                       .replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_MASK = (1 << 64) - 1
#: Pre-tokens remembered per generation of a worker's memory.
_REMEMBERED = 500_000


class PerfectHash:
    """Minimal perfect hash: n keys in n slots, each found without probing.

    Keys share small buckets. Buckets are placed largest first, each with the
    first multiplier that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.buckets = self.size // 3 + 1
        self.keys: list[bytes | None] = [None] * self.size
        self.multipliers = [1] * self.buckets
        groups: list[list] = [[] for _ in range(self.buckets)]
        for key in keys:
            code = xxhash.xxh3_64_intdigest(key)
            groups[code % self.buckets].append((code, key))
        for group in sorted(groups, key=len, reverse=True):
            multiplier = 1
            while group:
                slots = [((code * multiplier & _MASK) >> 24) % self.size for code, _ in group]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    self.multipliers[group[0][0] % self.buckets] = multiplier
                    for slot, (_, key) in zip(slots, group):
                        self.keys[slot] = key
                    break
                multiplier += 2

    def find(self, key: bytes) -> int:
        """The key's slot, or -1."""
        code = xxhash.xxh3_64_intdigest(key)
        slot = ((code * self.multipliers[code % self.buckets] & _MASK) >> 24) % self.size
        return slot if self.keys[slot] == key else -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a vocabulary file with base64 tokens and ranks on its lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tables for encoding and decoding; their size depends on the vocabulary alone."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks.get(key, -1) for key in self.whole.keys]
        by_id = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.tokens = pa.array(by_id, type=pa.large_binary())
        self.recent: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def __getstate__(self):
        return self.__dict__ | {"recent": {}, "older": {}}

    def join_bytes(self, piece: bytes) -> tuple:
        """Token ids of a pre-token that is no token itself."""
        find, size = self.ranks.get, len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # A pair is its rank and start in one number; only its latest one counts.
        latest = [-1] * size
        heap = []
        for i in range(size - 1):
            rank = find(piece[i:i + 2])
            if rank is not None:
                latest[i] = pair = rank << 32 | i
                heap.append(pair)
        heapify(heap)
        while heap:
            pair = heappop(heap)
            left = pair & 0xFFFFFFFF
            if latest[left] != pair:
                continue
            middle = after[left]
            after[left] = end = after[middle]
            latest[left] = latest[middle] = -1
            if end < size:
                before[end] = left
                rank = find(piece[left:after[end]])
                if rank is not None:
                    latest[left] = pair = rank << 32 | left
                    heappush(heap, pair)
            if left:
                start = before[left]
                rank = find(piece[start:end])
                if rank is None:
                    latest[start] = -1
                else:
                    latest[start] = pair = rank << 32 | start
                    heappush(heap, pair)
        out, i = [], 0
        while i < size:
            out.append(find(piece[i:after[i]]))
            i = after[i]
        return tuple(out)

    def _resolve(self, word: str) -> tuple:
        found = self.older.get(word)
        if found is None:
            piece = word.encode()
            slot = self.whole.find(piece)
            found = (self.ids[slot],) if slot >= 0 else self.join_bytes(piece)
        if len(self.recent) >= _REMEMBERED:
            self.older, self.recent = self.recent, {}
        self.recent[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        words = _SPLIT.findall(text)
        for word in set(words).difference(self.recent):
            self._resolve(word)
        known = self.recent
        try:
            return list(chain.from_iterable(map(known.__getitem__, words)))
        except KeyError:  # a new generation began within this text
            return list(chain.from_iterable(map(self._resolve, words)))


def _starts(lengths: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def encoder(vocabulary: Broadcast):
    """Column function from text to token ids; a null text has none."""
    def encode(texts: pa.Array) -> pa.Array:
        use = vocabulary.value.encode
        parts = [np.array(use(t.as_py() or ""), dtype=np.int32) for t in texts]
        return pa.ListArray.from_arrays(pa.array(_starts(list(map(len, parts))), type=pa.int32()),
                                        pa.array(np.concatenate([*parts, np.zeros(0, np.int32)])))
    return F.arrow_udf(encode, "array<int>")


def decoder(vocabulary: Broadcast):
    """Column function from token ids to bytes; null gives no bytes."""
    def decode(ids: pa.Array) -> pa.Array:
        tokens = vocabulary.value.tokens.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], dtype=np.int64)[:len(tokens) + 1]
        data = tokens.buffers()[2] or pa.py_buffer(b"")
        lengths = ids.value_lengths().fill_null(0).to_pylist()
        offsets = (ends[_starts(lengths)] if len(tokens) else np.zeros(len(ids) + 1)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data])
    return F.arrow_udf(decode, "binary")


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a rank file's tables to the executors; the default lies in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return spark.sparkContext.broadcast(Vocabulary(read_ranks(path)))


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text_column: str = "text",
                     ids_column: str = "ids") -> DataFrame:
    """Add the token ids of each whole text; an existing ``ids_column`` is replaced."""
    return docs.withColumn(ids_column, encoder(vocabulary)(F.col(text_column)))


def digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of the whole corpus."""
    vocabulary = share_vocabulary(spark, ranks_path)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ids = F.col("ids")
    return encode_documents(docs, vocabulary).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"),
        F.sha2(decoder(vocabulary)(ids), 256).alias("decoded_sha256"))
