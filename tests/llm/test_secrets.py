"""Secret scans against plain patterns and an exhaustive search. All credentials here are made up for the tests."""

import random
import re
from functools import cache

import pytest

from leaguelens.llm import secret_scan
from leaguelens.llm.byte_bpe import read_ranks
from leaguelens.llm.jobs import rank_file


@pytest.fixture(scope="module")
def guesser():
    return secret_scan.Guesser(read_ranks(rank_file()))


def plain_spans(text):
    out = []
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = rf"""({name}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern in enumerate((assign, "AKIA[A-Z0-9]+", "[0-9a-f]+")):
        for m in re.finditer(pattern, text):
            if len(m[2]) >= 6 if kind == 0 else len(m[0]) >= (20, 24)[kind - 1]:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["token", "Secret", "PASSWORD", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "abc", "0f", "AKIA", "Z9" * 8, "ab12" * 6,
             "K", "ſ", "x", "token:", ".", "\n"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert secret_scan.pattern_spans(text) == plain_spans(text), text


def test_cheapest_guess_equals_all_segmentations(guesser):
    def cheapest(value):
        @cache
        def rest(i):
            if i == len(value):
                return 0.0
            ways = [guesser.single(value[i]) + rest(i + 1)]
            for j in range(i + 3, len(value) + 1):
                if (part := guesser.part(value[i:j])) is not None:
                    ways.append(part + 1 + rest(j))
            return min(ways)
        return rest(0)

    rng = random.Random(3)
    parts = ["tiger", "T1ger", "1999", "31.12.2020", "qwert", "aaaa", "xyxyxy", "7", "Q", "!", "é", "pass"]
    for _ in range(300):
        value = "".join(rng.choices(parts, k=rng.randint(0, 5)))[:secret_scan.LONGEST_PART]
        assert guesser.bits(value) == pytest.approx(cheapest(value)), value
    assert guesser.bits("k#4Q" * 50_000, 40) <= 40


def test_only_values_that_are_hard_to_guess(spark, guesser):
    found = lambda text: [text[a:b] for a, k, b in secret_scan.all_spans(text, guesser) if k == 3]
    assert found("The password is gr8-Tk#9xQ!77, keep it.") == ["gr8-Tk#9xQ!77"]
    assert found("pwd: 'Vx9#mPq2$vL'") == ["Vx9#mPq2$vL"]
    for harmless in ("password is required", "the password: ********", "token: 2021-05-03", "login: https://host/x9K2qLz7", "passcode = qwertyuiop",
                     "secret: aaaaaaaaaaaaaaaaaaaaaaaa", "the password was forgotten", "tokens is9K2#qLz7x"):
        assert not found(harmless), harmless
    text = 'token = "0123456789abcdef01234567" and password is gr8-Tk#9xQ!77'
    rows = [(1, text, "kept", 5), (2, None, None, 5), (3, "", "x", None), (1, text, "kept", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, secrets int")
    got = secret_scan.find_secrets(spark, docs, rank_file())
    spans = {(r["doc_id"], r["kind"]): [tuple(s) for s in r["secrets"]] for r in got.collect()}
    assert got.count() == 4 and spans[2, None] == spans[3, "x"] == []
    assert spans[1, "kept"] == [("assign", 0, 33), ("hex", 9, 33), ("credential", 51, 64)]
    assert secret_scan.find_secrets(spark, docs.limit(0), rank_file()).count() == 0
