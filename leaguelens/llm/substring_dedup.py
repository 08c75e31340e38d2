"""Removal of passages that occurred before, found by recompression.

Recompression names runs and pairs of neighbouring symbols, round after round, where the symbols
alone decide which neighbours pair up. Equal passages therefore get equal symbols inside, wherever
they stand. A symbol's name is a hash of its parts, so all tasks agree on it without an exchange.
A Spark round then finds the symbols that occur more than once. A window of words can only repeat
if all symbols that it alone determines do, so most text is settled there; what remains is verified
by comparing the windows themselves, again in a Spark round, for their first occurrence.

A word goes if it lies in a window of `size` words whose sequence also starts earlier: in a document
with a smaller `doc_id`, or earlier in the same one. Rules for odd input: a null text has no words;
texts shorter than a window lose nothing; a null `doc_id` counts as the smallest. Repeated rows of
one `doc_id` are repeats of the first of them.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leaguelens.llm import blocks as B
from leaguelens.llm.hashing import U64, mix, window_hashes, word_chunks

ROUNDS = 3
_FAR = 1 << 40
_RUN, _PAIR = U64(0xD6E8FEB86659FD93), U64(0xA5CB9243F0AEF1B5)


def recompress(words: np.ndarray, row: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds: names, and the word range [low, high) that alone determines each.

    Each round first names runs of equal symbols. Then a bit of every name makes it a left or a
    right symbol, and each left one pairs with a right one behind it.
    """
    names, low = words, np.arange(len(words))
    high = low + 1
    for turn in range(rounds):
        if len(names) < 2:
            break
        joined = row[1:] == row[:-1]
        for pairs in (False, True):
            if pairs:
                left = (mix(names + U64(turn)) & U64(1)).astype(bool)
                glue = joined & left[:-1] & ~left[1:]
            else:
                glue = joined & (names[1:] == names[:-1])
            # What a symbol becomes depends on its neighbours, so their ranges count too.
            # At the edge of a text there is none; elsewhere the passage may go on, so no window
            # settles such a symbol.
            before, after = low - _FAR, high + _FAR
            before[1:][joined] = low[:-1][joined]
            after[:-1][joined] = high[1:][joined]
            if pairs:
                before, after = np.where(left, low, before), np.where(left, after, high)
            first = np.concatenate([[True], ~glue])
            start = np.flatnonzero(first)
            end = np.append(start[1:], len(names))
            size = end - start
            merged = names[start]
            big = size > 1
            merged[big] = (mix(merged[big] * _PAIR + names[end[big] - 1]) if pairs
                           else mix(merged[big] * _RUN + size[big].astype(U64)))
            # A pair is settled by its two members; a run or a lone symbol also by what ends it.
            low = np.where(big, low[start], before[start]) if pairs else before[start]
            high = np.where(big, high[end - 1], after[end - 1]) if pairs else after[end - 1]
            names, row = merged, row[start]
            joined = row[1:] == row[:-1]
    return names, low, high


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table


def _texts(table: pa.Table) -> pa.Array:
    return table.column("text").cast(pa.large_string()).combine_chunks() if table.num_rows else pa.array([], pa.large_string())


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").cast(pa.int64()).fill_null(-2**63).to_numpy()


def _chunk_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word, and start and hash of every window that lies within one row."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes = window_hashes(words, size)
    start = np.flatnonzero(row[size - 1:] == row[:len(hashes)]) if len(hashes) else np.zeros(0, int)
    return row, start, hashes[start]


def drop_repeats(spark: SparkSession, docs: DataFrame, size: int = 20) -> DataFrame:
    """`doc_id, n_words, n_removed, kept_text` for each document; kept words are joined by a space."""
    texts, buckets = B.deal(docs)

    def name_symbols(table: pa.Table) -> pa.Table:
        found = []
        for _, _, words, bounds, _, _ in word_chunks(_texts(table)):
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            names, low, high = recompress(words, row)
            found.append(names[high - low <= size])
        names, counts = np.unique(np.concatenate(found), return_counts=True)
        return B.outgoing(table.column("block")[0].as_py(), names, counts, buckets)

    def open_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Windows whose symbols are all shared, each distinct one with its first document here."""
        known, ids, hashes, owners = B.known_shared(answers), _ids(table), [], []
        for first, _, words, bounds, _, _ in word_chunks(_texts(table)):
            row, start, window = _chunk_windows(words, bounds, size)
            names, low, high = recompress(words, row)
            alone = (high - low <= size) & ~B.is_shared(names, known, buckets)
            shut = np.zeros(len(words) + 1, np.int64)
            np.add.at(shut, np.maximum(high[alone] - size, 0), 1)
            np.add.at(shut, low[alone] + 1, -1)
            free = np.cumsum(shut)[start] == 0
            hashes.append(window[free])
            owners.append(ids[first + row[start[free]]])
        hashes, owners = (np.concatenate(x) if x else np.zeros(0, U64) for x in (hashes, owners))
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order]
        first = B.split_runs(hashes)[:-1]
        hashes, owners = hashes[first], owners[first].astype(np.int64)
        bucket, order = B.by_bucket(hashes, buckets)
        cuts = B.split_runs(bucket)
        spans = list(zip(cuts[:-1], cuts[1:]))
        hashes, owners = hashes[order], owners[order]
        block = table.column("block")[0].as_py() if table.num_rows else 0
        return pa.table({"bucket": pa.array([bucket[a] for a, _ in spans], pa.int32()), "block": pa.array([block] * len(spans), pa.int32()),
                         "windows": pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                         "owners": pa.array([owners[a:b].tobytes() for a, b in spans], pa.binary())})

    def earlier_elsewhere(table: pa.Table) -> pa.Table:
        """For each block, its windows that a document with a smaller id in another block has."""
        parts = [np.frombuffer(x.as_py(), U64) for x in table.column("windows")]
        hashes = np.concatenate(parts)
        owners = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table.column("owners")])
        order = np.lexsort((owners, hashes))
        cuts = B.split_runs(hashes[order])
        least = np.empty(len(hashes), np.int64)
        least[order] = np.repeat(owners[order][cuts[:-1]], np.diff(cuts))
        late = np.split(owners > least, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"block": table.column("block"), "windows": pa.array([p[x].tobytes() for p, x in zip(parts, late)], pa.binary())}).filter(
            pa.array([bool(x.any()) for x in late]))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _sorted(table)
        late = [np.frombuffer(x.as_py(), U64) for x in answers.column("windows")]
        late = np.sort(np.concatenate(late)) if late else np.zeros(0, U64)
        texts, chunks = _texts(table), []
        for first, _, words, bounds, _, _ in word_chunks(texts):
            _, start, window = _chunk_windows(words, bounds, size)
            chunks.append((first, bounds, start, window))
        every = np.concatenate([c[3] for c in chunks]) if chunks else np.zeros(0, U64)
        repeated = np.ones(len(every), bool)
        repeated[np.unique(every, return_index=True)[1]] = False
        if len(late):
            repeated |= late[np.minimum(np.searchsorted(late, every), len(late) - 1)] == every
        total, removed, kept, done = [], [], [], 0
        for first, bounds, start, window in chunks:
            again = start[repeated[done:done + len(window)]]
            done += len(window)
            cover = np.zeros(bounds[-1] + 1, np.int64)
            np.add.at(cover, again, 1)
            np.add.at(cover, again + size, -1)
            keep = np.cumsum(cover)[:-1] == 0
            for i in range(len(bounds) - 1):
                words = (texts[first + i].as_py() or "").encode("utf-8", "surrogatepass").split()
                stay = keep[bounds[i]:bounds[i + 1]]
                n = int(stay.sum())
                total.append(len(words))
                removed.append(len(words) - n)
                kept.append(b" ".join(words if n == len(words) else compress(words, stay.tolist())))
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(total, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    by_block = texts.groupBy("block")
    shared = B.shared_names(by_block.applyInArrow(name_symbols, B.SENT))
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        open_windows, "bucket int, block int, windows binary, owners binary")
    late = windows.groupBy("bucket").applyInArrow(earlier_elsewhere, "block int, windows binary")
    return by_block.cogroup(late.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")
