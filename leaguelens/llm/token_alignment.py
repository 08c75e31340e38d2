"""Alignment of two tokenizers' tokens over the same text, and how often their ids meet.

Both token lists spell the same bytes. Where a token of each ends at the same byte, the text is cut;
between two cuts lies a group of tokens that correspond. To find the cuts, the ends of each list go
into a dictionary from end to index, and the common ends, in order, slice both lists. Within a
group, tokens whose bytes overlap are linked.

Neither vocabulary joins a letter with a sign or space after it, so a text is aligned in units that
end there, and frequent units are aligned once. Documents are packed into chunks that name each of
their units once and list the id pairs that are linked in them. How often two ids are linked in the whole
corpus is then a plain sum over the chunks' pairs, and each chunk is told the sums of its own.

Rules for odd input: null and empty texts, and those that a tokenizer does not spell byte by byte,
have no tokens: their counts are 0 and `groups` is null. Repeated rows each count.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, compress, count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from leaguelens.llm.tables import resident, stored

CHUNK_CHARS = 4 << 20
REMEMBERED_UNITS = 150_000
UNSPELLED = (0, 0, 0, "", b"")
# Letters and digits of the Latin blocks. A unit ends after them, if no word character follows, and before
# a space or line break.
_WORD = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
_units = re.compile(rf"\s*(?:[^\s{_WORD}]+|[{_WORD}]++(?=\w)|[^\S \n]\s*)*[{_WORD}]*").findall
_crosses = re.compile(rf"[{_WORD}]\W|[^\s▁][▁ \n]").search


def shown_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible Latin-1 ones stand for
    themselves, the others follow from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def align(a_lengths: list[int], b_lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Groups of tokens between common ends, given the tokens' lengths: the end, and a slice of each list."""
    a_ends = dict(zip(accumulate(a_lengths), count(1)))
    b_ends = dict(zip(accumulate(b_lengths), count(1)))
    ends = sorted(a_ends.keys() & b_ends.keys())
    a_stops, b_stops = list(map(a_ends.__getitem__, ends)), list(map(b_ends.__getitem__, ends))
    return zip(ends, [0, *a_stops], a_stops, [0, *b_stops], b_stops)


def overlaps(a_lengths: list[int], b_lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Places of the tokens of one group whose bytes overlap."""
    i = j = 0
    ahead = a_lengths[0] - b_lengths[0]  # how far A's token reaches beyond B's
    yield 0, 0
    while ahead:
        if ahead < 0:
            i += 1
            ahead += a_lengths[i]
        else:
            j += 1
            ahead -= b_lengths[j]
        yield i, j


class Aligner:
    """Two tokenizers and the units they aligned lately. An alignment has the numbers of tokens and groups,
    the groups as text, and the links as packed codes `id of A * size of B + id of B`."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        shown, ids = shown_bytes(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (1 + max(ids.values()))
        for token, i in ids.items():
            self.a_bytes[i] = bytes(shown[c] for c in token)
        self.size = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(self.size)]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_length, self.b_length = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        plain = [p for i, p in enumerate(names) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        self.split = (lambda text: [text, ""]) if any(map(_crosses, plain)) else _units
        self.lead = len(self.b.encode("a"))
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def learn(self, units: list[str]) -> None:
        """Align new units, all in one go. A letter stands before each, so that the pieces are those within a text."""
        a_length, b_length, size = self.a_length, self.b_length, self.size
        a_ids = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)]
        b_ids = [ids[self.lead:] for ids in self.b.encode(["a" + u for u in units], num_threads=1)]
        spell = lambda tokens, ids: b"".join(map(tokens.__getitem__, chain.from_iterable(ids)))
        if not spell(self.a_bytes, a_ids) == spell(self.b_bytes, b_ids) == "".join(units).encode():
            spelled = [spell(self.a_bytes, [a]) == spell(self.b_bytes, [b]) == u.encode() for u, a, b in zip(units, a_ids, b_ids)]
            self.known.update((u, UNSPELLED) for u, s in zip(units, spelled) if not s)
            units, a_ids, b_ids = (list(compress(x, spelled)) for x in (units, a_ids, b_ids))
        a, b = list(chain.from_iterable(a_ids)), list(chain.from_iterable(b_ids))
        unit_ends = accumulate(len(u.encode()) for u in units)
        unit, unit_end, text, codes = iter(zip(units, a_ids, b_ids)), next(unit_ends, 0), [], []
        for end, i, k, j, m in align(list(map(a_length.__getitem__, a)), list(map(b_length.__getitem__, b))):
            if k - i == m - j == 1:
                text.append(f"{a[i]}|{b[j]}")
                codes.append(a[i] * size + b[j])
            else:
                x, y = a[i:k], b[j:m]
                text.append(f"{','.join(map(str, x))}|{','.join(map(str, y))}")
                codes += [x[p] * size + y[q] for p, q in overlaps([a_length[t] for t in x], [b_length[t] for t in y])]
            if end == unit_end:
                name, own_a, own_b = next(unit)
                self.known[name] = len(own_a), len(own_b), len(text), ";".join(text), array("q", codes).tobytes()
                unit_end, text, codes = next(unit_ends, 0), [], []

    def look_up(self, units: list[str]) -> list[tuple]:
        """Alignments of distinct units."""
        if len(self.known) > REMEMBERED_UNITS:  # units in use move on; the others are forgotten
            self.older, self.known = self.known, {}
        self.known.update((u, self.older[u]) for u in units if u not in self.known and u in self.older)
        new = [u for u in units if u not in self.known]
        for k in range(0, len(new), 4096):
            self.learn(new[k:k + 4096])
        return list(map(self.known.__getitem__, units))


PACKED = ("chunk long, doc_ids array<{id_type}>, lengths binary, units binary, counts binary, groups binary, links binary, "
          "pairs array<struct<pair: long, n: long>>")


def pack(aligner: Aligner, doc_ids: list, texts: list[str | None]) -> dict:
    """One chunk, compressed: how many units each document has, their numbers within the chunk, and for each
    distinct unit its counts, groups, and links as places in the chunk's list of pairs."""
    found = [aligner.split(" " + t)[:-1] if t else [] for t in texts]
    distinct = list(set().union(*found))
    place = dict(zip(distinct, count()))
    lengths = np.array(list(map(len, found)), np.int64)
    units = np.fromiter(map(place.__getitem__, chain.from_iterable(found)), np.uint32, lengths.sum())
    known = aligner.look_up(distinct)
    counts = np.array([(*k[:3], len(k[4]) // 8) for k in known], np.int32).reshape(-1, 4)
    codes = np.frombuffer(b"".join([k[4] for k in known]), np.int64)
    # A text with a unit that is not spelled byte by byte has no tokens at all.
    bad = np.append(0, np.cumsum(counts[units, 0] == 0))
    ends = np.append(0, np.cumsum(lengths))
    spelled = bad[ends[1:]] == bad[ends[:-1]]
    units, lengths = units[np.repeat(spelled, lengths)], lengths * spelled
    pairs, links = np.unique(codes, return_inverse=True)
    times = np.repeat(np.bincount(units, minlength=len(distinct)), counts[:, 3])
    n = np.bincount(links, weights=times, minlength=len(pairs)).astype(np.int64)
    parts = {"lengths": lengths, "units": units, "counts": counts, "links": links.astype(np.uint32), "groups": "\n".join([k[3] for k in known]).encode()}
    return {"doc_ids": doc_ids, **{name: zstandard.compress(part) for name, part in parts.items()}, "pairs": [{"pair": p, "n": k} for p, k in zip(pairs.tolist(), n.tolist())]}


def unpack(row: dict, told: list[dict]) -> tuple[np.ndarray, Iterator[str | None]]:
    """For each document of a chunk its six numbers, and its groups as text."""
    told = sorted((t["pair"], t["total"], t["best"]) for t in told)
    total, best = np.array([t[1] for t in told], np.int64), np.array([t[2] for t in told], np.int64)
    part = lambda name, kind: np.frombuffer(zstandard.decompress(row[name]), kind)
    links, counts = part("links", np.uint32), part("counts", np.int32).reshape(-1, 4)
    units, lengths = part("units", np.uint32), part("lengths", np.int64)
    sums = lambda values, sizes: np.diff(np.append([0], np.cumsum(values))[np.append([0], np.cumsum(sizes))])
    each = [*counts.T.astype(np.int64), *(sums(x[links], counts[:, 3]) for x in (best, total))]
    numbers = np.stack([sums(x[units], lengths) for x in each], 1)
    ends, text = np.append(0, np.cumsum(lengths)).tolist(), zstandard.decompress(row["groups"]).decode().split("\n").__getitem__
    return numbers, (";".join(map(text, units[a:b].tolist())) if b > a else None for a, b in zip(ends, ends[1:]))


def align_documents(spark: SparkSession, docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """`doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups` for each `doc_id, text` row.

    `byte_level` is a tokenizer file of a byte-level vocabulary (A), `pieces` a sentence-piece model (B).
    An id pair's count is how many links of all documents have it. `n_best` are the links whose count
    is the highest of their B id, `count_sum` adds up the counts of a document's links. `groups` lists the
    ids of corresponding tokens (`a1,a2|b1;a3|b2,b3`).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed_schema = PACKED.format(id_type=id_type)

    def align_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = resident(("aligner", byte_level, pieces), lambda: Aligner(byte_level, pieces))
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, texts, size = [], [], 0
        for batch in chain(batches, [None]):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)) if batch is not None else ():
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= CHUNK_CHARS:
                    yield pa.RecordBatch.from_pylist([{"chunk": next(numbers), **pack(aligner, ids, texts)}], schema=arrow_schema)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([{"chunk": next(numbers), **pack(aligner, ids, texts)}], schema=arrow_schema)

    arrow_schema = to_arrow_schema(spark.createDataFrame([], packed_schema).schema)
    packed = stored(docs.select("doc_id", "text").mapInArrow(align_chunks, packed_schema), "aligned-chunks")
    size = Aligner(byte_level, pieces).size
    pairs = packed.select("chunk", F.inline("pairs"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % size)
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    told = pairs.join(totals, "pair").groupBy("chunk").agg(F.collect_list(F.struct("pair", "total", "best")).alias("told"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                numbers, texts = unpack(row, row["told"] or [])
                for lo in range(0, len(numbers), 500):
                    part = numbers[lo:lo + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][lo:lo + 500], arrow_schema.field("doc_ids").type.value_type), *map(pa.array, part.T.copy()),
                         pa.array([next(texts) for _ in part], pa.string())], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return packed.drop("pairs").join(told, "chunk", "left").mapInArrow(
        finish, f"doc_id {id_type}, {' long, '.join(names[1:-1])} long, groups string")
