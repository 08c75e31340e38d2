"""Secrets in texts: patterns, and values after words like "password" that would be hard to guess.

Patterns find assignments to names such as `token`, cloud access keys and long hexadecimal strings.
After words that announce a credential, any value is rated by the number of guesses it would
take: dynamic programming cuts it into the cheapest sequence of words, dates, repeats, keyboard
walks and characters that must be tried one by one. A value that takes many guesses is a
secret, whatever its form (`the password is gr8-Tiger!77`); `required`, `********` or `2021-05-03` is not.

Word ranks come from a byte-level vocabulary, whose ids are in order of use. Rules for odd input: a
null text has no secrets. Repeated rows each get their own result. Offsets are code points, ends
exclusive. A column named `secrets` in the input is replaced; all others pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.byte_bpe import read_ranks
from leaguelens.llm.tables import resident

KINDS = ("assign", "access", "hex", "credential")
LEAST_BITS = 36.0
LONGEST_PART = 24
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
# Characters that often stand for a letter in passwords.
STAND_INS = str.maketrans("@431!05$7", "aaeliosst")

_assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A).finditer
_access = re.compile("AKIA[A-Z0-9]{16,}").finditer
_hex = re.compile("[0-9a-f]{24,}").finditer
_context = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|credentials?|login)["')\]]?\s{0,4}"""
    r"""(?::|=>?|->|\b(?:is|was)\b(?=\s))\s{0,4}(?![a-z]+://)["'`(\[<]?([^\s"'`]{6,})""", re.I | re.A).finditer
_date = re.compile(r"(?:19|20)\d\d(?:([-./]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])([-./]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d").fullmatch


def key_neighbours() -> dict[str, str]:
    """Keys that touch each key of a keyboard, itself included."""
    at = {key: (row, place) for row, keys in enumerate(KEY_ROWS) for place, key in enumerate(keys)}
    return {k: "".join(o for o, (r, p) in at.items() if abs(r - row) + abs(p - place) <= 1 or (r - row, p - place) in ((1, -1), (-1, 1)))
            for k, (row, place) in at.items()}


class Guesser:
    """Guess costs in bits, given the words of a vocabulary in order of their use."""

    def __init__(self, tokens: list[bytes]):
        self.words: dict[str, float] = {}
        for token in tokens:
            word = token.decode("utf-8", "replace").strip().lower()
            if len(word) > 2 and word.isalpha():
                self.words.setdefault(word, log2(len(self.words) + 2))
        self.near = key_neighbours()

    def single(self, c: str) -> float:
        """Bits of one character that is tried blindly within its class."""
        return log2(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 200)

    def part(self, text: str) -> float | None:
        """Bits of a part as one word, date, repeat or keyboard walk; None if it is none of these."""
        low, n, options = text.lower(), len(text), []
        capitals = 0 if text == low else 1 if text[1:] == low[1:] or text.isupper() else 3
        if low in self.words:
            options.append(self.words[low] + capitals)
        elif (plain := low.translate(STAND_INS)) in self.words:
            options.append(self.words[plain] + capitals + 2)
        if n > 3 and text[0].isdigit() and _date(text):
            options.append(log2(200) if n == 4 else log2(200 * 365))
        if n > 2:
            for unit in range(1, n // 2 + 1):
                if n % unit == 0 and text == text[:unit] * (n // unit):
                    options.append(sum(map(self.single, text[:unit])) + log2(n // unit))
                    break
            if all(b in self.near.get(a, "") for a, b in zip(low, low[1:])):
                steps = [(self.near[a].index(b), len(self.near[a])) for a, b in zip(low, low[1:])]
                turns = 1 + sum(x != y for x, y in zip(steps, steps[1:]))
                options.append(log2(46) + turns * log2(6) + log2(n) + capitals)
        return min(options, default=None)

    def bits(self, value: str, enough: float = float("inf")) -> float:
        """Bits of the cheapest way to guess a value. It stops once any way costs `enough`."""
        best = [0.0]
        for end in range(1, len(value) + 1):
            cost = best[end - 1] + self.single(value[end - 1])
            for start in range(max(0, end - LONGEST_PART), end - 2):
                if best[start] + 1 < cost and (part := self.part(value[start:end])) is not None:
                    cost = min(cost, best[start] + part + 1)  # one more bit to say that a part ends here
            best.append(cost)
            if min(best[-LONGEST_PART:]) >= enough:
                return enough
        return best[-1]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the patterns' matches, in order."""
    spans = [(m.start(), 0, m.end()) for m in _assign(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _access(text)]
    spans += [(m.start(), 2, m.end()) for m in _hex(text)]
    return sorted(spans)


def all_spans(text: str, guesser: Guesser, least_bits: float = LEAST_BITS) -> list[tuple[int, int, int]]:
    """The patterns' spans, and the hard-to-guess values that none of them covers."""
    spans = pattern_spans(text)
    added = []
    for m in _context(text):
        start, end = m.span(1)
        while text[end - 1] in ".,;:!?)]>" and end - start > 6:
            end -= 1
        if not any(a <= start and end <= b for a, _, b in spans) and guesser.bits(text[start:end], least_bits) >= least_bits:
            added.append((start, 3, end))
    return sorted(spans + added) if added else spans


def find_secrets(spark: SparkSession, docs: DataFrame, ranks_path: str, least_bits: float = LEAST_BITS) -> DataFrame:
    """Add `secrets`, an array of `kind, start, end` by start. Values after credential words count from `least_bits`."""
    tokens = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [f for f in docs.schema.fields if f.name != "secrets"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = resident(("guesser", ranks_path), lambda: Guesser(tokens.value))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t.as_py() or "", guesser, least_bits)]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(found, kind)],
                                             names=[f.name for f in kept] + ["secrets"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{fields}{', ' if kept else ''}secrets array<struct<kind: string, start: int, end: int>>")


def spans_text(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
