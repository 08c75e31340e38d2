"""Byte-level BPE encoding and decoding of whole texts.

Each text is cut by the vocabulary's split pattern. A piece that is itself in the vocabulary is
resolved by one lookup in a minimal perfect hash. Any other piece is merged from its bytes:
neighbours are linked, and a heap always yields the pair of lowest rank, leftmost first.

Rules for odd input: a null text encodes as an empty one (no tokens); null token ids decode to
empty bytes. Repeated rows each get their own result, and other columns pass through.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.llm.tables import few_rows, resident

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of the Latin blocks (up to U+024F) only, where the standard library's faster
# engine can name the letters, numbers and white space one by one.
LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
SPACES = "\t-\r \u0085\u00a0"
LATIN_PATTERN = (f" ?[{LETTERS}]+| ?[{NUMBERS}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                 f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
REMEMBERED_PIECES = 250_000
REMEMBERED_LENGTH = 64


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in id order (a line holds the base64 of a token and its id)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from vocabulary tokens to their ids.

    Keys fall into small groups. Each group of several keys has a displacement that sends all of
    them to free slots; a group of one key names its slot directly. There are exactly as many
    slots as keys, and a slot's key is compared, so strangers are told apart.
    """

    def __init__(self, tokens: list[bytes]):
        keys = [(hash(t) & 0xFFFFFFFFFFFFFFFF, i) for i, t in enumerate(tokens) if t]
        self.size = n = len(keys)
        self.groups = m = n // 2 + 1
        grouped: list[list[tuple[int, int]]] = [[] for _ in range(m)]
        for h, i in keys:
            grouped[h % m].append((h >> 17, i))
        self.shift = [0] * m
        self.slot_id = [-1] * n
        self.slot_key: list[bytes] = [b""] * n
        order = sorted(range(m), key=lambda g: -len(grouped[g]))
        free = n - 1
        for g in order:
            members = grouped[g]
            if not members:
                break
            if len(members) == 1:
                while self.slot_id[free] >= 0:
                    free -= 1
                slots = [free]
                self.shift[g] = -free - 1
            else:
                d = 0
                while True:
                    slots = [(h ^ (d * 0x9E3779B1)) % n for h, _ in members]
                    if len(set(slots)) == len(slots) and all(self.slot_id[s] < 0 for s in slots):
                        break
                    d += 1
                self.shift[g] = d
            for s, (_, i) in zip(slots, members):
                self.slot_id[s] = i
                self.slot_key[s] = tokens[i]

    def find(self, key: bytes) -> int:
        """The key's id, or -1."""
        h = hash(key) & 0xFFFFFFFFFFFFFFFF
        d = self.shift[h % self.groups]
        slot = -d - 1 if d < 0 else ((h >> 17) ^ (d * 0x9E3779B1)) % self.size
        return self.slot_id[slot] if self.slot_key[slot] == key else -1


class Encoder(dict):
    """Pieces to packed token ids, remembered for frequent short pieces."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens = tokens
        self.known = PerfectHash(tokens)
        self.older: dict[str, bytes] = {}
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall
        self.beyond_latin = re.compile("[^\0-\u024f]").search
        self.single = [self.known.find(bytes([b])) for b in range(256)]
        self.pairs = {}  # two neighbouring tokens' ids to that of the token they spell together
        find = self.known.find
        for rank, token in enumerate(tokens):
            for cut in range(1, len(token)):
                if (left := find(token[:cut])) >= 0 and (right := find(token[cut:])) >= 0:
                    self.pairs[left << 32 | right] = rank

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if self.beyond_latin(text) else self.split_latin(text)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            data = piece.encode("utf-8", "surrogatepass")
            whole = self.known.find(data)
            packed = array("I", [whole] if whole >= 0 else self.merge(data)).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:  # pieces in use move on; the others are forgotten
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of a piece that is no token itself, by merging its bytes in rank order.

        `ids` holds the token that starts at each byte and `after`, `before` link the tokens. A
        heap entry packs a merged token's rank and place; it is stale if the pair there has changed.
        """
        pair, n = self.pairs.get, len(data)
        ids = [self.single[b] for b in data]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r << 32 | i for i in range(n - 1) if (r := pair(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or ids[i] < 0 or pair(ids[i] << 32 | ids[j]) != entry >> 32:
                continue
            ids[i], ids[j] = merged, _ = entry >> 32, -1
            after[i] = end = after[j]
            if end < n:
                before[end] = i
                if (r := pair(merged << 32 | ids[end])) is not None:
                    heappush(heap, r << 32 | i)
            if i and (r := pair(ids[k := before[i]] << 32 | merged)) is not None:
                heappush(heap, r << 32 | k)
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))


def _append(df: DataFrame, names: list[str], kinds: list[T.DataType], work) -> DataFrame:
    """Run `work(batch) -> arrays` over a few rows at a time, keeping all columns."""
    schema = T.StructType([f for f in df.schema.fields if f.name not in names]
                          + [T.StructField(n, k) for n, k in zip(names, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            kept = [n for n in batch.schema.names if n not in names]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + work(batch), names=kept + names)

    return df.mapInArrow(run, schema)


def encode(spark: SparkSession, docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """Add `n_tokens` and `token_ids` (packed little-endian unsigned 32-bit ids) to each row.

    Columns of these names that the input already has are replaced.
    """
    vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = resident(("encoder", ranks_path), lambda: Encoder(vocabulary.value))
        packed = [encoder.encode(t.as_py() or "") for t in batch.column(text_column)]
        return [pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())]

    return _append(docs, ["n_tokens", "token_ids"], [T.LongType(), T.BinaryType()], work)


def decode(spark: SparkSession, tokens: DataFrame, ranks_path: str, ids_column: str = "token_ids") -> DataFrame:
    """Add `decoded`, the bytes that the packed token ids stand for."""
    vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        token = vocabulary.value.__getitem__
        ids = (np.frombuffer(p.as_py() or b"", "<u4").tolist() for p in batch.column(ids_column))
        return [pa.array([b"".join(map(token, row)) for row in ids], pa.binary())]

    return _append(tokens, ["decoded"], [T.BinaryType()], work)


def round_trip_digests(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for each document."""
    encoded = encode(spark, docs.select("doc_id", "text"), ranks_path).drop("text")
    return decode(spark, encoded, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
