"""N-gram Jaccard join of documents, with set-relation skipping.

A document is the set of its word shingles. Two link when the sets' Jaccard similarity reaches the
threshold. The join is exact:

1. Linked sets share many of their smallest shingle hashes. Blocks of documents learn which of these
   others have too, and only documents with enough of them go on.
2. Equal sets are represented by one document. An index lists the sets that hold a rare shingle by
   size and position. Lists are blocks of one size; by the position of the shingle, the rest of a
   block is skipped once too little of the sets remains to reach the threshold.
3. Each set is first compared with a few sets of each list, then with the list's most central one, as
   these answers show it. For the other pairs, answers are derived from these: sets that are already
   connected need no comparison, and two sets whose similarities to the same third set differ too much
   cannot link. Only what remains is compared in full.

Rules for odd input: a text with fewer words than a shingle is one shingle; a null or empty text has
an empty set and links with nothing. `doc_id` must be unique; a null one links with nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm import blocks as B
from leaguelens.llm.hashing import U64, mix, window_hashes, word_chunks
from leaguelens.llm.links import components
from leaguelens.llm.tables import release, stored

COUNTERS = 1 << 17
PIVOTS = 3


def least_shared(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of `n` shares with any set it links with: ceil(percent * n / 100)."""
    return -(-n * percent // 100)


def pack(s: np.ndarray) -> bytes:
    """The upper 48 bits of sorted shingle hashes, which still tell the shingles of a pair apart.

    The first byte of each hash hardly changes from one to the next, so it takes about a bit: a set bit
    per hash, with a clear bit at each step to the next value. The other five bytes follow as they are.
    """
    if not len(s):
        return b""
    steps = np.zeros(len(s) + 256, np.uint8)
    steps[np.arange(len(s)) + (s >> U64(56)).astype(np.int64)] = 1
    return np.packbits(steps).tobytes() + (s >> U64(16)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The 48 bits of each hash of a packed set, sorted."""
    n = packed_size(len(packed))
    wide = np.zeros((n, 8), np.uint8)
    if n:
        data = np.frombuffer(packed, np.uint8)
        wide[:, :5] = data[-5 * n:].reshape(-1, 5)
        wide[:, 5] = np.flatnonzero(np.unpackbits(data[:-5 * n])) - np.arange(n)
    return wide.view(U64).ravel()


def packed_size(length: int) -> int:
    """How many hashes a packed set of `length` bytes holds: n take 5 n + ceil((n + 256) / 8) bytes."""
    return max(0, (length - 32) * 8 // 41)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    sets = []
    for _, _, words, bounds, _, _ in word_chunks(column, lower=True):
        shingles = window_hashes(words, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                sets.append(np.unique(shingles[a:b - size + 1]))
            elif b > a:  # the whole sequence; its length keeps it apart from longer ones
                sets.append(mix(window_hashes(words[a:b], int(b - a)) + U64(b - a)))
            else:
                sets.append(np.zeros(0, U64))
    return sets


def screened_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """`doc_id, n_shingles, shingles` (packed; null for documents that cannot link with any).

    A linked pair has, in hash order, its first common shingles early in both sets: within the
    shingles that one may lack plus as many as are asked for. A quarter of the set is asked for.
    """
    texts, buckets = B.deal(docs)
    asked = lambda n: -(-n // 4)
    early = lambda s: s[:len(s) - least_shared(len(s), percent) + asked(len(s))]
    column = lambda t: t.column("text").cast(pa.large_string()).combine_chunks() if t.num_rows else pa.array([], pa.large_string())

    def send(table: pa.Table) -> pa.Table:
        release()
        names, counts = np.unique(np.concatenate([early(s) for s in shingle_sets(column(table), size)]), return_counts=True)
        return B.outgoing(table.column("block")[0].as_py(), names, counts, buckets)

    def screen(table: pa.Table, answers: pa.Table) -> pa.Table:
        release()
        known, sets = B.known_shared(answers), shingle_sets(column(table), size)
        stay = [len(s) > 0 and B.is_shared(early(s), known, buckets).sum() >= asked(least_shared(len(s), percent)) for s in sets]
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                         "shingles": pa.array([pack(s) if k else None for s, k in zip(sets, stay)], pa.binary()),
                         "digest": pa.array([hashlib.md5(s.tobytes()).digest() if k else None for s, k in zip(sets, stay)], pa.binary())})

    by_block = texts.groupBy("block")
    shared = B.shared_names(by_block.applyInArrow(send, B.SENT))
    return by_block.cogroup(shared.groupBy("block")).applyInArrow(
        screen, "doc_id long, n_shingles long, shingles binary, digest binary")


def frequent_slots(sets: DataFrame) -> dict[int, int]:
    """Counter slots of clearly more than average use. The fixed number of slots bounds the result;
    it only orders shingles in the index, rare ones first."""
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                data = np.concatenate([unpack(x) for x in batch.column("shingles").slice(lo, 256).to_pylist()])
                total += np.bincount((data % U64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used, "n": total[used]})

    counts = stored(sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")), "shingle-slots")
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / COUNTERS
    return {r["slot"]: r["n"] for r in counts.filter(F.col("n") > mean + 6 * mean ** 0.5 + 8).collect()}


def index_entries(spark: SparkSession, sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """The prefix index in packed parts: for each bucket `shingles, sizes, places, docs`."""
    ranks = np.zeros(COUNTERS, np.int64)
    for slot, n in frequent_slots(sets).items():
        ranks[slot] = n
    shared = spark.sparkContext.broadcast(ranks)

    def post(batches):
        ranks = shared.value
        for batch in batches:
            parts = []
            for doc, packed in zip(batch.column("doc_id").to_pylist(), batch.column("shingles")):
                s = unpack(packed.as_py())
                total = len(s)
                s = s[np.lexsort((s, ranks[(s % U64(COUNTERS)).astype(np.int64)]))][:len(s) - least_shared(len(s), percent) + 1]
                parts.append((mix(s), np.full(len(s), total), np.arange(len(s)), np.full(len(s), doc)))
            if not parts:
                continue
            name, size, place, doc = (np.concatenate(x) for x in zip(*parts))
            bucket, order = B.by_bucket(name, buckets)
            cuts = B.split_runs(bucket)
            spans = list(zip(cuts[:-1], cuts[1:]))
            pack = lambda x, kind: pa.array([x[order][a:b].astype(kind).tobytes() for a, b in spans], pa.binary())
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket[a] for a, _ in spans], pa.int32()), "shingles": pack(name, U64),
                                              "sizes": pack(size, np.int32), "places": pack(place, np.int32), "docs": pack(doc, np.int64)})

    return sets.select("doc_id", "shingles").mapInArrow(
        post, "bucket int, shingles binary, sizes binary, places binary, docs binary")


def _lists(table: pa.Table):
    """The index lists of a bucket: sizes, places and documents, by size and place."""
    read = lambda c, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(c)])
    name, size, place, doc = read("shingles", U64), read("sizes", np.int32), read("places", np.int32), read("docs", np.int64)
    order = np.lexsort((doc, place, size, name))
    name, size, place, doc = name[order], size[order].astype(np.int64), place[order].astype(np.int64), doc[order]
    cuts = B.split_runs(name)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            yield size[a:b], place[a:b], doc[a:b]


def _can_link(size, place, other_size, other_place, percent: int):
    """Whether two sets that have a shingle at these places can still share enough. Earlier common
    shingles put the pair into an earlier list too, so here at most the shorter rest is common."""
    need = -(-percent * (size + other_size) // (100 + percent))
    return np.minimum(size - place, other_size - other_place) >= need


def _pivots(doc: np.ndarray) -> list[int]:
    """The list's members that all others are compared with: the first ones by hashed orders."""
    return sorted({int(mix(doc.astype(U64) + U64(k << 40)).argmin()) for k in range(PIVOTS)})


def compare(pairs: DataFrame, sets: DataFrame, buckets: int) -> DataFrame:
    """Common shingles of each pair: `a, b, size_a, size_b, common`.

    Pairs meet the set of `a` in its block. The set of `b`, which may be in very many pairs, is sent to
    each block once, however many of the block's sets are compared with it.
    """
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int").alias("block")
    dealt = pairs.select(block("a"), "a", "b")
    sent = dealt.select("block", "b").distinct().join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    asked = dealt.unionByName(sent, allowMissingColumns=True)

    def work(own: pa.Table, asked: pa.Table) -> pa.Table:
        mine = dict(zip(own.column("doc_id").to_pylist(), own.column("shingles")))
        is_pair = pc.is_valid(asked.column("a"))
        others = asked.filter(pc.invert(is_pair))
        theirs = {b: unpack(x.as_py()) for b, x in zip(others.column("b").to_pylist(), others.column("shingles_b"))}
        rows, last, x = [], None, None
        of_pairs = asked.filter(is_pair).sort_by("a")
        for a, b in zip(of_pairs.column("a").to_pylist(), of_pairs.column("b").to_pylist()):
            if a != last:
                last, x = a, unpack(mine[a].as_py())
            y = theirs[b]
            at = np.minimum(np.searchsorted(x, y), len(x) - 1)
            rows.append((a, b, len(x), len(y), int((x[at] == y).sum())))
        return pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(("a", "b", "size_a", "size_b", "common"))})

    return sets.select(block("doc_id"), "doc_id", "shingles").groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        work, "a long, b long, size_a long, size_b long, common long")


def first_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Each set of a list with each of the list's pivots, pivots also with each other: rows `a, b`.

    The other rows have, in the columns of `index`, the lists that hold pairs without a pivot.
    """
    def work(table: pa.Table) -> pa.Table:
        a, b, left = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for size, place, doc in _lists(table):
            pivots = _pivots(doc)
            if len(doc) > len(pivots) + 1:
                left.append((np.full(len(doc), len(left), U64), size.astype(np.int32), place.astype(np.int32), doc))
            for turn, k in enumerate(pivots):
                fits = _can_link(size, place, size[k], place[k], percent)
                fits[pivots[:turn + 1]] = False
                a.append(doc[fits])
                b.append(np.full(int(fits.sum()), doc[k]))
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], 1), axis=0)
        none, names = pa.nulls(len(pairs)), ("shingles", "sizes", "places", "docs")
        found = pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "bucket": none.cast(pa.int32()), **{n: none.cast(pa.binary()) for n in names}})
        if not left:
            return found
        lists = {n: pa.array([np.concatenate(x).tobytes()], pa.binary()) for n, x in zip(names, zip(*left))}
        return pa.concat_tables([found, pa.table({"a": pa.nulls(1, pa.int64()), "b": pa.nulls(1, pa.int64()),
                                                  "bucket": table.column("bucket").slice(0, 1), **lists})])

    return index.groupBy("bucket").applyInArrow(
        work, "a long, b long, bucket int, shingles binary, sizes binary, places binary, docs binary")


def open_pairs(index: DataFrame, known: DataFrame, percent: int, central: bool) -> DataFrame:
    """Pairs that the answers so far leave open; if `central`, only those with the most central set of a
    list, which has the least mean distance to the list's pivots. In a group of edited copies that is
    the text they stem from, to which copies are more alike than to each other.

    `known` has for each set its component so far and the sets it was compared with (`pivots`), with
    Jaccard distances. The distance is a metric, so two sets whose distances to a common pivot
    differ by more than the threshold allows cannot link.
    """
    def members(batches):
        for batch in batches:
            for bucket, docs in zip(batch.column("bucket").to_pylist(), batch.column("docs")):
                ids = np.unique(np.frombuffer(docs.as_py(), np.int64))
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.full(len(ids), bucket), pa.int32()), "doc_id": ids})

    told = index.select("bucket", "docs").mapInArrow(members, "bucket int, doc_id long").distinct().join(known, "doc_id")
    far = 1 - percent / 100 + 1e-9

    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = dict(zip(answers.column("doc_id").to_pylist(), answers.column("component").to_pylist()))
        near = {d: {p["b"]: p["distance"] for p in x} for d, x in zip(answers.column("doc_id").to_pylist(), answers.column("pivots").to_pylist())}
        found = set()
        for size, place, doc in _lists(table) if table.num_rows else ():
            groups = np.array([group.get(d, d) for d in doc.tolist()])
            if (groups == groups[0]).all():
                continue
            pivots = doc[_pivots(doc)].tolist()
            away = np.array([[0.0 if d == p else near.get(d, {}).get(p, np.nan) for p in pivots] for d in doc.tolist()])
            if central:
                distance = np.nan_to_num(away, nan=1.0).mean(axis=1)
                distance[np.isin(doc, pivots)] = np.inf  # compared with all others already
                k = int(distance.argmin())
                fits = (groups != groups[k]) & _can_link(size, place, size[k], place[k], percent)
                middle = int(doc[k])
                found.update((a, middle) for a in doc[fits].tolist() if a not in near.get(middle, ()) and middle not in near.get(a, ()))
                continue
            cuts = B.split_runs(size)
            names, counts = np.unique(groups, return_counts=True)
            # Every open pair has a member outside the largest group.
            for i in np.flatnonzero(groups != names[counts.argmax()]):
                for lo, hi in zip(cuts[:-1], cuts[1:]):  # blocks of one size, in order of place
                    if size[lo] * percent > size[i] * 100 or size[i] * percent > size[lo] * 100:
                        continue
                    need = -(-percent * (size[i] + size[lo]) // (100 + percent))
                    if size[i] - place[i] < need:
                        continue
                    hi = lo + int(np.searchsorted(place[lo:hi], size[lo] - need, "right"))  # skip the rest of the block
                    left = (groups[lo:hi] != groups[i]) & ~(np.abs(away[lo:hi] - away[i]) > far).any(axis=1)
                    a = int(doc[i])
                    found.update((min(a, b), max(a, b)) for b in doc[lo:hi][left].tolist()
                                 if b not in near.get(a, ()) and a not in near.get(b, ()))
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return index.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(work, "a long, b long").distinct()


def link_documents(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """`doc_id, n_shingles, component_id` for each document."""
    every = stored(screened_sets(docs, size, percent), "shingle-sets")
    screened = every.filter("shingles is not null and doc_id is not null")
    first = stored(screened.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    copies = stored(screened.select("doc_id", "digest").join(first, "digest").select("doc_id", "first"), "set-copies")
    sets = stored(screened.join(copies.filter("doc_id = first").select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", "shingles"), "distinct-shingles")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = stored(index_entries(spark, sets, percent, buckets), "shingle-index")
    linked = F.expr(f"100 * common >= {percent} * (size_a + size_b - common)")
    listed = stored(first_pairs(index, percent), "first-pairs")
    lists = listed.filter("bucket is not null").select(index.columns)
    answers = stored(compare(listed.filter("a is not null").select("a", "b").distinct(), sets, buckets), "first-answers")
    links = answers.filter(linked).select("a", "b")
    distance = (1 - F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("distance")
    for central in (True, False):
        so_far = components(links)
        compared = answers.groupBy(F.col("a").alias("doc_id")).agg(F.collect_list(F.struct("b", distance)).alias("pivots"))
        known = stored(sets.select("doc_id").join(compared, "doc_id", "left").join(
            so_far.select(F.col("id").alias("doc_id"), "component_id"), "doc_id", "left").select(
            "doc_id", F.coalesce("component_id", "doc_id").alias("component"), F.coalesce("pivots", F.array()).alias("pivots")), "known-answers")
        new = stored(compare(open_pairs(lists, known, percent, central), sets, buckets), "more-answers")
        answers = answers.unionByName(new)
        links = so_far.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(new.filter(linked).select("a", "b"))
    joined = components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return every.select("doc_id", "n_shingles").join(joined, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
