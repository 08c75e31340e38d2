"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a Lempel-Ziv compressor would: each phrase is the longest one seen before plus
one more byte. Texts that compress well together share phrases, so the likeness of two phrase sets,
estimated from their smallest hashes, tells compression-like similarity without comparing texts.

Rules for odd input: a null text counts as empty. Two empty texts are alike (1.0), an empty and a
non-empty one are not (0.0). Rows with a null `doc_id` come before all
others, but the last document is followed by the first one that has an id.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.hashing import span_hashes
from leaguelens.llm.tables import block_count, text_bytes

SIGNATURE_SIZE = 128


class Parse:
    """A Lempel-Ziv parse that can be continued in more than one way."""

    def __init__(self, known: dict[int, int] | None = None, state: int = 0, cuts: list[int] | None = None, size: int = 0):
        self.known, self.state, self.cuts, self.size = known or {}, state, cuts or [], size

    def branch(self) -> Parse:
        return Parse(self.known.copy(), self.state, self.cuts.copy(), self.size)

    def feed(self, data: bytes) -> Parse:
        """Go on with more bytes. `known` maps a phrase and one more byte to the longer phrase."""
        known, state, cut = self.known, self.state, self.cuts.append
        find = known.get
        for place, byte in enumerate(data, self.size + 1):
            key = state << 8 | byte
            state = find(key, 0)
            if not state:
                known[key] = len(known) + 1
                cut(place)
        self.state, self.size = state, self.size + len(data)
        return self

    def signature(self, data: bytes) -> np.ndarray:
        """The smallest hashes of the distinct phrases of `data`, the bytes fed so far."""
        ends = np.array(self.cuts + [self.size] * (self.state > 0), np.int64)
        if not len(ends):
            return np.zeros(0, np.uint32)
        hashes = span_hashes(np.frombuffer(data, np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:SIGNATURE_SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common phrases: estimated from the smallest hashes of the union, exact for short texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:SIGNATURE_SIZE]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def fingerprint(text: str | None) -> np.ndarray:
    data = (text or "").encode("utf-8", "surrogatepass")
    return Parse().feed(data).signature(data)


def as_text(signature: np.ndarray) -> str:
    return base64.b64encode(signature.astype("<u4").tobytes()).decode()


def next_document_blocks(docs: DataFrame) -> DataFrame:
    """`block, guest, doc_id, text`: documents in ranges of `doc_id`, whole texts shuffled once.

    The first document of each range is also a guest in the range before (that of the first range
    in the last), so every document meets its successor in its own block.
    """
    blocks = block_count(docs.sparkSession, text_bytes(docs))
    starts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(blocks)], 20 * blocks)).first()[0] or [0]
    first = docs.agg(F.min("doc_id")).first()[0]
    starts = np.unique(np.array([first if first is not None else 0, *starts], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        values = ids.fillna(starts[0]).astype("int64").to_numpy()
        block = np.maximum(np.searchsorted(starts, values, "right") - 1, 0)
        opens = known & (starts[block] == values)
        return pd.Series([[b, (b - 1) % len(starts)] if o else [b] for b, o in zip(block.tolist(), opens)])

    return docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("guest", "block"))


def fingerprint_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy whose second half gives way to the
    beginning of the next document, with the likeness to that copy and to the next document."""
    def work(table: pa.Table) -> pa.Table:
        rows = table.select(["guest", "doc_id", "text"]).to_pylist()
        order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "")
        own, guests = sorted((r for r in rows if not r["guest"]), key=order), sorted((r for r in rows if r["guest"]), key=order)
        texts = [r["text"] or "" for r in own + guests[:1]]
        out, parsed = [], []
        for i, text in enumerate(texts):
            half = len(text) - len(text) // 2
            head = text[:half].encode("utf-8", "surrogatepass")
            data = text.encode("utf-8", "surrogatepass")
            parse = Parse().feed(head)
            if i < len(own):
                following = texts[i + 1] if i + 1 < len(texts) else text
                edited = head + following[:len(text) // 2].encode("utf-8", "surrogatepass")
                parsed_edit = parse.branch().feed(edited[len(head):]).signature(edited)
                out.append((own[i]["doc_id"], len(text), edited, parsed_edit))
            parsed.append(parse.feed(data[len(head):]).signature(data))
        if len(parsed) == len(own):
            parsed.append(parsed[-1] if parsed else np.zeros(0, np.uint32))
        return pa.table({
            "doc_id": pa.array([r[0] for r in out], pa.int64()), "n_chars": pa.array([r[1] for r in out], pa.int64()),
            "edited": pa.array([r[2] for r in out], pa.binary()),
            "fingerprint": [as_text(parsed[i]) for i in range(len(out))], "edited_fingerprint": [as_text(r[3]) for r in out],
            "near_edited": [likeness(parsed[i], r[3]) for i, r in enumerate(out)],
            "near_next": [likeness(parsed[i], parsed[i + 1]) for i in range(len(out))]}).cast(schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.binary()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return next_document_blocks(docs).groupBy("block").applyInArrow(
        work, "doc_id long, n_chars long, edited binary, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
