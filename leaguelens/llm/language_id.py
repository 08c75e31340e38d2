"""Language identification with segmentation-marginalised unigrams.

The pieces are the tokens of a fixed public vocabulary that spell letters. For each language the
model has a probability per piece. A word's probability is the sum over all ways to cut it into
pieces, which a forward pass computes; a text's score is the product over its words. Training
counts the words of labelled documents and re-estimates the piece probabilities from the expected
use of each piece over all segmentations (forward and backward passes).

Words are runs of letters in lower case; a longer one than `LONGEST` bytes is scored in parts of
that length. Rules for odd input: a null text, or one without letters, is `und` with score 0.
Documents without a language are not trained on. Without any labelled text every document is `und`.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.byte_bpe import read_ranks
from leaguelens.llm.tables import few_rows, resident, stored

UNDETERMINED = "und"
LONGEST = 40
PIECE_BYTES = 12
SMOOTHING = 0.5
REMEMBERED_WORDS = 400_000
TEXTS = 256  # scored at a time
# Signs such as ½, ② and Ⅷ are word characters to Python, but no letters.
_number_signs = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_letters = re.compile(r"[^\W\d_]{1,%d}" % LONGEST).findall


def words_of(text: str) -> list[str]:
    """Letter runs of a text in lower case, in parts if very long.

    Number signs become spaces first. In the pattern, each letter would be compared with all of them.
    """
    text = text.lower()
    if not text.isascii():
        for sign in _number_signs.intersection(text):
            text = text.replace(sign, " ")
    return _letters(text)


def spelled(word: str) -> list[bytes]:
    """A word as UTF-8 with a leading space, in parts of at most `LONGEST` bytes."""
    data = b" " + word.encode("utf-8", "surrogatepass")
    return [data] if len(data) <= LONGEST else [data[i:i + LONGEST] for i in range(0, len(data), LONGEST)]


def piece_table(ranks_path: str) -> list[bytes]:
    """The vocabulary's tokens up to `PIECE_BYTES` long; single bytes make every word spellable."""
    return [t for t in read_ranks(ranks_path) if 0 < len(t) <= PIECE_BYTES]


@dataclass
class Model:
    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray  # of each piece (row) in each language (column)

    def __post_init__(self):
        # Ids of the pieces; -1 for what only begins one.
        self.index = {p[:n]: -1 for p in self.pieces for n in range(1, len(p))}
        self.index.update((p, i) for i, p in enumerate(self.pieces))
        self.seen: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def __getstate__(self):
        return self.languages, self.pieces, self.chances

    def __setstate__(self, state):
        self.languages, self.pieces, self.chances = state
        self.__post_init__()

    def lattice(self, words: list[bytes]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length: (start, end, word rows, piece ids) of all vocabulary pieces."""
        find, out = self.index.get, []
        n = len(words[0])
        for start in range(n):
            rows, open_words = np.arange(len(words)), words
            for end in range(start + 1, min(n, start + PIECE_BYTES) + 1):
                ids = np.fromiter([find(w[start:end], -2) for w in open_words], np.int64, len(rows))
                if (ids >= 0).any():
                    out.append((start, end, rows[ids >= 0], ids[ids >= 0]))
                going_on = ids > -2
                rows, open_words = rows[going_on], list(compress(open_words, going_on.tolist()))
                if not open_words:
                    break
        return out

    def forward(self, words: list[bytes], edges) -> np.ndarray:
        """Probability of every prefix of the words, summed over its segmentations."""
        reach = np.zeros((len(words[0]) + 1, len(words), len(self.languages)))
        reach[0] = 1
        for start, end, rows, ids in edges:
            reach[end, rows] += reach[start, rows] * self.chances[ids]
        return reach

    def expected_use(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in the counted words, over all segmentations."""
        use = np.zeros_like(self.chances)
        for length in sorted(set(map(len, words))):
            at = [i for i, w in enumerate(words) if len(w) == length]
            same = [words[i] for i in at]
            edges = self.lattice(same)
            reach = self.forward(same, edges)
            rest = np.zeros_like(reach)
            rest[length] = counts[at] / reach[length]
            for start, end, rows, ids in reversed(edges):
                flow = self.chances[ids] * rest[end, rows]
                np.add.at(use, ids, flow * reach[start, rows])
                rest[start, rows] += flow
        return use

    def _learn(self, words: list[str]) -> None:
        new = np.zeros((len(words), len(self.languages)))
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for i, w in enumerate(words):
            for part in spelled(w):
                by_length.setdefault(len(part), []).append((i, part))
        for parts in by_length.values():
            at, same = zip(*parts)
            np.add.at(new, list(at), np.log(self.forward(same, self.lattice(same))[-1]))
        if len(self.seen) + len(words) > REMEMBERED_WORDS:
            self.seen, self.scores = {}, self.scores[:0]
        self.seen.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, new])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most likely language of each text and its posterior probability."""
        names, sure = [], []
        for lo in range(0, len(texts), TEXTS):
            found = [words_of(t) if t else [] for t in texts[lo:lo + TEXTS]]
            words = list(chain.from_iterable(found))
            ids = list(map(self.seen.get, words))
            new = {w for w, i in zip(words, ids) if i is None}
            if new:
                if len(self.seen) + len(new) > REMEMBERED_WORDS:  # it will forget, so ask for all again
                    new = set(words)
                self._learn(sorted(new))
                ids = list(map(self.seen.__getitem__, words))
            scores, done = self.scores[np.array(ids, np.int64)], 0
            for n in map(len, found):
                if not n or not self.languages:
                    names.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = scores[done:done + n].sum(axis=0)
                done += n
                best = int(total.argmax())
                names.append(self.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
        return names, sure


def train(spark: SparkSession, labelled: DataFrame, ranks_path: str, sample_per_language: int = 4000,
          rounds: int = 3) -> Model:
    """Learn from `doc_id, text, lang` rows.

    At most about `sample_per_language` documents of each language are used, chosen by a hash of
    `doc_id`. Words are counted and pieces summed on the executors; only one table of pieces by
    languages reaches the driver, whose size the vocabulary bounds.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = piece_table(ranks_path)
    model = Model(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    if not languages:
        return model
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, sample_per_language / sizes[k])))])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                seen.setdefault(lang.as_py(), Counter()).update(words_of(text.as_py()))
            for lang, words in seen.items():
                parts = [(part, n) for word, n in words.items() for part in spelled(word)]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(parts), pa.string()), "word": pa.array([p for p, _ in parts], pa.binary()),
                    "n": pa.array([n for _, n in parts], pa.int64())})

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, word binary, n long")
    by_word = stored(counted.groupBy("word").pivot("lang", languages).agg(F.sum("n")).na.fill(0), "language-words")

    for _ in range(rounds):
        current = model

        def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(current.chances)
            for batch in batches:
                counts = np.stack([batch.column(i + 1).to_numpy(zero_copy_only=False) for i in range(len(languages))], 1)
                total += current.expected_use(batch.column(0).to_pylist(), counts.astype(float))
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": piece, "lang": lang, "n": total[piece, lang]})

        sums = by_word.mapInArrow(use, "piece long, lang long, n double").groupBy("piece", "lang").agg(
            F.sum("n").alias("n")).toPandas()
        used = np.full((len(pieces), len(languages)), SMOOTHING)
        used[sums["piece"], sums["lang"]] += sums["n"]
        model = Model(languages, pieces, used / used.sum(axis=0))
    return model


def identify(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) from the whole `text`; other columns pass through."""
    shared, name = spark.sparkContext.broadcast(model), uuid.uuid4().hex
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = resident(("languages", name), lambda: shared.value)
        for batch in few_rows(batches):
            names, sure = own.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                names=[f.name for f in kept] + ["lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
