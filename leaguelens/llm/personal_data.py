"""Personal data in texts: patterns, and a semi-Markov conditional random field for what they miss.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Around digits
and at signs, the random field then scores whole candidate spans by features of the entire span
(digit count, grouping, checksum, surroundings) and picks boundaries and types jointly by dynamic
programming over spans of bounded length. It learns from the pattern's own finds, some of them
rewritten without their give-away sign, so it also finds `555-123-4567` or `name at host dot org`.
Spans of the patterns always stay; the field only adds spans that do not overlap them.

Rules for odd input: a null text has no spans. Offsets are code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.tables import few_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# A number starts where no digit stands before it, so long runs of digits are read once.
_ip = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_not_digit = re.compile("[^0-9]+")
_signs = re.compile("[0-9]+|@| at ").finditer


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, in the order of `KINDS` and then by start."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _domain(text, at + 1) if start < at else None
        if host:
            spans.append((0, start, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    for m in _ip(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((1, m.start(), m.end()))
    for m in _card(text):
        digits = _not_digit.sub("", m[0]) if m.end() - m.start() <= 37 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _phone(text):
            if 9 <= len(_not_digit.sub("", m[0])) <= 15:
                spans.append((3, m.start(), m.end()))
    return spans


# The random field reads a region around each number or at sign: as many tokens as the longest candidate
# span has, so no span is cut. Features are computed for about `LONGEST_PART` characters at a time.
LONGEST_PART = 4000
LONGEST_TOKENS = 16
_tokens = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S).finditer
_reach = re.compile(r"(?:[0-9]++|[^\W\d_]++|\s++|.){0,%d}+" % LONGEST_TOKENS, re.S).match
_cues = [re.compile(p, re.I) for p in (
    r"\b(?:e-?mail|contact|write|courriel|correo)\W*$", r"\b(?:ip|host|server|address|adresse)\W*$",
    r"\b(?:card|visa|credit|karte|carte|tarjeta)\W*$", r"\b(?:tel|phone|call|fax|mobile|telefon|telefono)\w*\W*$")]


def start_before(text: str, at: int, floor: int) -> int:
    """Where the last `LONGEST_TOKENS` tokens before `at` start, or `floor` if that is later."""
    width = 96
    while True:
        low = max(floor, at - width)
        length = _reach(text[low:at][::-1]).end()  # tokens are the same when read backwards
        if low == floor or length < at - low:
            return at - length
        width *= 8


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of a text that may hold personal data, in order."""
    start, end = 0, -1
    for sign in _signs(text):
        if sign.start() >= end:
            begin = start_before(text, sign.start(), max(end, 0))
            if begin > end:
                if end >= 0:
                    yield start, end
                start = begin
        end = _reach(text, sign.end()).end()
    if end >= 0:
        yield start, end


_quad = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}").fullmatch
_address = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+").fullmatch
_spelled = re.compile(r"[\w.%+-]+ at \w+(?: dot \w+)+").fullmatch
_grouped = re.compile(r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}").fullmatch
_unusual = re.compile(r"[^\w .@()+-]|\s\s").search
_between = re.compile(r"\D+").split


def cues_before(text: str, start: int) -> list[bool]:
    """Which kinds of personal data the words before a span announce."""
    before = text[max(0, start - 16):start]
    return [bool(cue.search(before)) for cue in _cues]


def span_features(text: str, start: int, end: int, cues: list[bool]) -> list[bool]:
    """Features of the whole candidate span; the last ones, with `cues`, look at its surroundings."""
    span = text[start:end]
    digits = _not_digit.sub("", span)
    n, letters = len(digits), any(c.isalpha() for c in span)
    quad = not letters and _quad(span)
    before, after = text[start - 1:start], text[end:end + 1]
    inner = lambda c: bool(c) and (c.isalnum() or c in "@_")
    groups = _between(span) if not letters else []
    return [
        True, letters, n < 7, 7 <= n <= 8, 9 <= n <= 12, 13 <= n <= 19, n > 19,
        bool(quad) and all(int(g) <= 255 for g in groups), bool(quad),
        "@" in span and bool(_address(span)), " dot " in span and bool(_spelled(span)),
        not letters and 13 <= n <= 19 and luhn(digits), not letters and span[0] == "+",
        not letters and bool(_grouped(span)),
        bool(_unusual(span)), not letters and len(groups) == 1,
        inner(before), inner(after), before in ("+", "(", "-", ".", "/", "=", '"') and bool(before),
        text.startswith(" dot ", end),
        *cues]


N_FEATURES = 20 + len(_cues)


def candidates(text: str, taken: bytes = b"", lo: int = 0, hi: int | None = None) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Token bounds of a text from `lo` to `hi`, the candidate spans as token ranges, and their features.

    A candidate has at most `LONGEST_TOKENS` tokens, starts and ends on text, and touches no character
    that is marked by a 1 in `taken`. It holds an at sign or spells one, has several numbers, or is
    one number as long as those of phones and cards.
    """
    hi = len(text) if hi is None else hi
    tokens = list(_tokens(text, lo, hi))
    bounds = [m.start() for m in tokens] + [hi]
    free = [taken.find(1, m.start(), m.end()) < 0 for m in tokens]
    starts = [f and (m[0][0].isalnum() or m[0] in "+(") for m, f in zip(tokens, free)]
    spans, features = [], []
    for i, opens in enumerate(starts):
        if not opens:
            continue
        sign, cues = 0, None
        for j in range(i, min(len(tokens), i + LONGEST_TOKENS)):
            if not free[j]:
                break
            word = tokens[j][0]
            sign += word[0].isdigit() + 6 * (word == "@" or word == "at") + (len(word) > 3 and word[0].isdigit())
            if word[0].isalnum() and (sign >= 3 or i == j and word[0].isdigit() and 7 <= len(word) <= 19):
                spans.append((i, j + 1))
                cues = cues or cues_before(text, bounds[i])
                features.append(span_features(text, bounds[i], bounds[j + 1], cues))
    return bounds, spans, np.array(features, float) if features else np.zeros((0, N_FEATURES))


def best_spans(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The non-overlapping typed spans of greatest total score; tokens outside spans score 0."""
    ending: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(spans):
        ending.setdefault(j, []).append(k)
    best, choice = [0.0] * (n + 1), [None] * (n + 1)
    kind = scores.argmax(axis=1) if len(spans) else []
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for k in ending.get(j, ()):
            value = best[spans[k][0]] + scores[k, kind[k]]
            if value > best[j]:
                best[j], choice[j] = value, k
    out, j = [], n
    while j:
        if choice[j] is None:
            j -= 1
        else:
            i = spans[choice[j]][0]
            out.append((int(kind[choice[j]]), i, j))
            j = i
    return out[::-1]


def fit(regions: list[str], rounds: int = 80, rate: float = 0.8, penalty: float = 0.01) -> np.ndarray:
    """Weights (kinds by features) that maximize the likelihood of the patterns' spans in `regions`.

    Every other e-mail address and phone number is rewritten without its sign, at the same label;
    half of these phone numbers also lose what separates their digits.
    """
    weights = np.zeros((len(KINDS), N_FEATURES))
    cases = []
    for number, text in enumerate(regions):
        gold = pattern_spans(text)
        if number % 2 and len(gold) == 1 and gold[0][0] in (0, 3):
            kind, a, b = gold[0]
            new = (text[a:b].replace("@", " at ").replace(".", " dot ") if kind == 0 else re.sub(r"^\+[0-9]{1,3} ?", "", text[a:b]))
            if kind == 0:
                new = re.sub(r"^(.*) dot (.* at )", r"\1.\2", new)
            elif number % 4 == 3:
                new = _not_digit.sub("", new)
            text, gold = text[:a] + new + text[b:], [(kind, a, a + len(new))]
        bounds, spans, features = candidates(text)
        at = {(bounds[i], bounds[j]): k for k, (i, j) in enumerate(spans)}
        truth = [(at[a, b], kind) for kind, a, b in gold if (a, b) in at]
        if spans and len(truth) == len(gold):
            cases.append((len(bounds) - 1, spans, features, truth))
    total = np.full_like(weights, 1e-8)
    for _ in range(rounds if cases else 0):
        slope = -penalty * weights
        for n, spans, features, truth in cases:
            scores = np.clip(features @ weights.T, -30, 30)
            each = np.exp(scores)
            mass = each.sum(axis=1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            ahead[0] = behind[n] = 1
            k = 0
            by_end = sorted(range(len(spans)), key=lambda k: spans[k][1])
            for j in range(1, n + 1):
                ahead[j] += ahead[j - 1]
                while k < len(by_end) and spans[by_end[k]][1] == j:
                    ahead[j] += ahead[spans[by_end[k]][0]] * mass[by_end[k]]
                    k += 1
            k = len(spans) - 1
            for i in range(n - 1, -1, -1):
                behind[i] += behind[i + 1]
                while k >= 0 and spans[k][0] == i:
                    behind[i] += behind[spans[k][1]] * mass[k]
                    k -= 1
            edge = np.array(spans)
            chance = each * (ahead[edge[:, 0]] * behind[edge[:, 1]] / ahead[n])[:, None]
            slope -= chance.T @ features
            for k, kind in truth:
                slope[kind] += features[k]
        total += slope ** 2
        weights += rate * slope / np.sqrt(total)
    return weights


def worthwhile_spans(text: str, taken: bytes, weights: np.ndarray, caution: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start, end and scores of the candidates that score above 0 as some kind, by start. A long region,
    as in a table of numbers, is read in parts; each sees the spans that begin in it to their end."""
    for lo, hi in regions(text):
        while lo < hi:
            cut = next(_tokens(text, lo + LONGEST_PART)).end() if hi - lo > LONGEST_PART else hi
            bounds, spans, features = candidates(text, taken, lo, min(hi, _reach(text, cut).end()))
            scores = features @ weights.T - caution
            for k in np.flatnonzero(scores.max(axis=1) > 0):
                i, j = spans[k]
                if bounds[i] < cut:
                    yield bounds[i], bounds[j], scores[k]
            lo = cut


def chosen_spans(group: list[tuple[int, int, np.ndarray]]) -> list[Span]:
    """The best choice among spans that overlap."""
    places = sorted({x for a, b, _ in group for x in (a, b)})
    at = {x: i for i, x in enumerate(places)}
    best = best_spans(len(places) - 1, [(at[a], at[b]) for a, b, _ in group], np.array([s for _, _, s in group]))
    return [(kind, places[i], places[j]) for kind, i, j in best]


def all_spans(text: str, weights: np.ndarray, caution: float = 1.0) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with the field's additions. `caution` is a cost per added span."""
    base = pattern_spans(text)
    taken = bytearray(len(text) if base else 0)
    for _, a, b in base:
        taken[a:b] = b"\1" * (b - a)
    added, group, end = [], [], 0
    for span in worthwhile_spans(text, taken, weights, caution):
        if group and span[0] >= end:  # no span crosses this place, so both sides are chosen apart
            added += chosen_spans(group)
            group = []
        group.append(span)
        end = max(end, span[1])
    if group:
        added += chosen_spans(group)
    return base, sorted(base + added) if added else base


def train(docs: DataFrame, sample: int = 300) -> np.ndarray:
    """Fit the random field on at most `sample` short regions, taken in hash order."""
    def short_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = [t.as_py() or "" for t in batch.column("text")]
            found = [t[a:b] for t in texts for a, b in regions(t) if b - a <= 160]
            yield pa.RecordBatch.from_pydict({"region": pa.array(found, pa.string())})

    rows = docs.select("text").mapInArrow(short_regions, "region string").distinct().orderBy(F.xxhash64("region"), "region").limit(sample)
    return fit([r["region"] for r in rows.collect()])


def find_personal_data(spark: SparkSession, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `base` and `found`, arrays of `kind, start, end`: the patterns' spans, and all spans."""
    shared = spark.sparkContext.broadcast(weights)
    kept = [f for f in docs.schema.fields if f.name not in ("base", "found")]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            both = [all_spans(t.as_py() or "", shared.value) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array([rows(x[i]) for x in both], kind) for i in (0, 1)],
                names=[f.name for f in kept] + ["base", "found"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.mapInArrow(run, f"{fields}, base {spans}, found {spans}")


def spans_text(spans: str) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(found: DataFrame) -> DataFrame:
    """Replace every span in `found` by its kind in angle brackets; overlapping spans become one."""
    def cover(text: str, spans: list[dict]) -> str:
        out, done = [], 0
        for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= done:
                out += [text[done:s["start"]], f"<{s['kind'].upper()}>"]
            done = max(done, s["end"])
        return "".join([*out, text[done:]])

    names = [n for n in found.columns if n not in ("base", "found")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = pa.array([cover(t.as_py(), s.as_py()) if s.as_py() else t.as_py() for t, s in
                              zip(batch.column("text"), batch.column("found"))], pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == "text" else batch.column(n) for n in names], names=names)

    return found.mapInArrow(run, found.select(*names).schema)
