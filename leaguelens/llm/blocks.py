"""Hash-dealt blocks of documents, and names that more than one document has.

Documents are dealt to blocks by a hash of their id. To learn which names (hashes of shingles or
phrases) are shared, each block sends every distinct name once, to a bucket that the name chooses,
however many of its documents have it. The bucket answers each block with the names that others
have too. So a name that a third of all documents hold costs one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.tables import block_count, text_bytes

LOW = np.uint64(0xFFFFFFFF)


def deal(docs: DataFrame) -> tuple[DataFrame, int]:
    """`block, doc_id, text` and the number of blocks, sized to the texts."""
    blocks = block_count(docs.sparkSession, text_bytes(docs))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text"), blocks


def by_bucket(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted bucket numbers that occur, and where each one's names start in a stable bucket order."""
    bucket = (names >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return bucket[order].astype(np.int32), order


def split_runs(values: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal values in a sorted array."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]) if len(values) else np.zeros(1, int)


def outgoing(block: int, names: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """Rows `bucket, block, names, several`: a block's distinct names by bucket. Within a bucket 32
    bits tell names apart; a chance match only makes a name look shared."""
    bucket, order = by_bucket(names, buckets)
    cuts = split_runs(bucket)
    low, several = (names & LOW).astype(np.uint32)[order], (counts > 1)[order]
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({
        "bucket": pa.array([bucket[a] for a, _ in spans], pa.int32()), "block": pa.array([block] * len(spans), pa.int32()),
        "names": pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
        "several": pa.array([np.packbits(several[a:b]).tobytes() for a, b in spans], pa.binary())})


def _answer(table: pa.Table) -> pa.Table:
    names = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("names")]
    several = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(n)).astype(bool) for x, n in zip(table.column("several"), names)]
    seen, counts = np.unique(np.concatenate([*names, *(n[s] for n, s in zip(names, several))]), return_counts=True)
    shared = seen[counts > 1]
    at = [np.minimum(np.searchsorted(shared, n), max(len(shared) - 1, 0)) for n in names]
    found = [n[shared[i] == n] if len(shared) else n[:0] for n, i in zip(names, at)]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "names": pa.array([f.tobytes() for f in found], pa.binary())}).filter(pa.array([len(f) > 0 for f in found]))


def shared_names(sent: DataFrame) -> DataFrame:
    """For each block, its names that are shared: `block, bucket, names`."""
    return sent.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, names binary")


SENT = "bucket int, block int, names binary, several binary"


def known_shared(answers: pa.Table) -> np.ndarray:
    """The shared names of a block as sorted (bucket, low bits) keys."""
    parts = [np.frombuffer(n.as_py(), np.uint32).astype(np.uint64) | np.uint64(b.as_py() << 32)
             for b, n in zip(answers.column("bucket"), answers.column("names"))]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def is_shared(names: np.ndarray, known: np.ndarray, buckets: int) -> np.ndarray:
    if not len(known):
        return np.zeros(len(names), bool)
    keys = ((names >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (names & LOW)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
