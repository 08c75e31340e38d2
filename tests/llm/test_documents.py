"""Document operators against brute-force versions. All texts here are made up for the tests."""

import hashlib
import os
import random
import re
import string
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from leaguelens.llm import byte_bpe, language_id, personal_data, phrase_fingerprint, shingle_join, source_mix, substring_dedup, tables
from leaguelens.llm.jobs import rank_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(n=120, seed=5):
    """Random texts with exact and near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(string.ascii_letters + "\u00e9\u00df", k=rng.randint(1, 9))) for _ in range(900)]
    text = lambda k: rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=k))
    passage, out = text(60), [None, "", " \n", "one", "One", "a b c d e", "A b c d e", "x " * 300, "\u4f60\u597d \U0001f600 12'll  "]
    while len(out) < n:
        kind = rng.randrange(5)
        base = rng.choice(out) or "word"
        if kind == 0:
            out.append(base)
        elif kind == 1:
            near = WORD.findall(base)
            near[rng.randrange(len(near)) if near else 0:1] = ["edited"]
            out.append(" ".join(near))
        elif kind == 2:
            out.append(f"{text(rng.randint(1, 40))} {passage} {text(rng.randint(1, 40))}")
        else:
            out.append(text(rng.randint(1, 300)))
    return out


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_tokens_equal_the_reference_library(spark, docs, texts, nothing):
    tokens = byte_bpe.read_ranks(rank_file())
    peer = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)})
    got = byte_bpe.decode(spark, byte_bpe.encode(spark, docs, rank_file()), rank_file()).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == peer.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text
    assert byte_bpe.round_trip_digests(spark, nothing, rank_file()).count() == 0


def groups_by_all_pairs(texts):
    """Set size and group of each text, from a comparison of every pair."""
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def groups(found):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}


def test_near_duplicates_equal_all_pairs(spark, docs, texts, nothing):
    assert groups(shingle_join.link_documents(spark, docs)) == groups_by_all_pairs(texts)
    assert shingle_join.link_documents(spark, nothing).count() == 0


def test_copies_that_only_their_original_links(spark):
    rng = random.Random(3)
    texts = []
    for name in ("a", "b"):
        original = [f"{name}{i}" for i in range(120)]
        copies = [original]
        for n in range(50):
            copy = list(original)
            for at in rng.sample(range(5, 115), 3 + n % 3):
                copy[at] = f"edit{n}-{at}"
            copies.append(copy)
        texts += [" ".join(c) for c in copies]
    rng.shuffle(texts)
    want = groups_by_all_pairs(texts)
    assert 2 < len({g for _, g in want.values()}) < 100
    assert groups(shingle_join.link_documents(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))) == want


def test_repeats_equal_a_scan_in_order(spark, docs, texts, nothing):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substring_dedup.drop_repeats(spark, docs).collect()}
    assert got == want and any(x[1] for x in want.values())
    assert substring_dedup.drop_repeats(spark, nothing).count() == 0


def test_fingerprints(spark, docs, texts, nothing):
    F = phrase_fingerprint
    got = {r["doc_id"]: r for r in F.fingerprint_documents(spark, docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, following = t or "", texts[(i + 1) % len(texts)] or ""
        edited = t[:len(t) - len(t) // 2] + following[:len(t) // 2]
        own, other = F.fingerprint(t), F.fingerprint(following)
        assert got[i]["n_chars"] == len(t) and bytes(got[i]["edited"]).decode() == edited
        assert got[i]["fingerprint"] == F.as_text(own) and got[i]["edited_fingerprint"] == F.as_text(F.fingerprint(edited))
        assert got[i]["near_next"] == pytest.approx(F.likeness(own, other))
    assert F.fingerprint_documents(spark, nothing).count() == 0


def phrases(text):
    """Distinct phrases of a text: each is the longest one seen before and one more byte."""
    data, seen, found, phrase = text.encode(), set(), set(), b""
    for i in range(len(data)):
        phrase += data[i:i + 1]
        if phrase not in seen:
            seen.add(phrase)
            found.add(phrase)
            phrase = b""
    return found | ({phrase} if phrase else set())


def test_likeness_of_short_texts_is_the_exact_share():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ("".join(rng.choices("abcé ", k=rng.randint(1, 120))) for _ in range(2))
        x, y = phrases(a), phrases(b)
        got = phrase_fingerprint.likeness(phrase_fingerprint.fingerprint(a), phrase_fingerprint.fingerprint(b))
        assert got == pytest.approx(len(x & y) / len(x | y))


def test_mix_meets_targets(spark, docs, texts, nothing):
    mix = source_mix.mix_sources(docs, [5.0, 2.0, 1.0]).toPandas()
    assert len(mix) == len(texts) and (mix["taken"] <= 3 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by["source_size"]).all() and abs(by["target"].sum() - mix["size"].sum()) < 1e-3
    assert (abs(by["taken"] - by["target"]) <= 1).all()
    repeated = source_mix.repeat_documents(docs, source_mix.mix_sources(docs, [5.0, 2.0, 1.0]))
    assert sum(len(WORD.findall(r["text"])) for r in repeated.collect()) == mix["taken"].sum()
    assert source_mix.mix_sources(nothing, [1.0]).count() == 0


def test_packed_shingles_are_small_and_whole():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 8, 9, 600, 5000):
        shingles = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        packed = shingle_join.pack(shingles)
        assert (shingle_join.unpack(packed) == shingles >> np.uint64(16)).all() and len(packed) <= 5.125 * len(shingles) + 33
    ends = np.array([0, 2**64 - 1], np.uint64)
    assert (shingle_join.unpack(shingle_join.pack(ends)) == ends >> np.uint64(16)).all()


def test_shingle_sets_are_made_without_what_earlier_work_kept(spark, monkeypatch):
    docs, steps = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), []
    grouped = type(docs.groupBy("doc_id"))
    apply = grouped.applyInArrow
    monkeypatch.setattr(grouped, "applyInArrow", lambda self, step, schema: steps.append(step) or apply(self, step, schema))
    shingle_join.screened_sets(docs, 5, 75)
    assert tables.resident("a large model", lambda: 1) == 1
    steps[0](pa.table({"block": [0], "text": ["a b c"]}))
    assert tables.resident("a large model", lambda: 2) == 2


def test_long_batches_are_worked_on_and_returned_in_small_ones(spark, monkeypatch):
    docs, steps = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), []
    kind = type(docs)
    apply = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda self, step, schema: steps.append(step) or apply(self, step, schema))
    byte_bpe.encode(spark, docs, rank_file())
    language_id.identify(spark, docs, language_id.Model(["en"], [b" ", b"a"], np.ones((2, 1)) / 2))
    personal_data.redact(personal_data.find_personal_data(spark, docs, np.zeros((len(personal_data.KINDS), personal_data.N_FEATURES))))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": ["a"] * 1000, "base": [[]] * 1000, "found": [[]] * 1000})
    for step in steps:
        parts = list(step(iter([batch])))
        assert [i for part in parts for i in part.column("doc_id").to_pylist()] == list(range(1000))
        assert max(part.num_rows for part in parts) <= tables.FEW_ROWS
    assert len(steps) == 4


def test_capped_source_passes_on_its_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes, [5.0, 2.0, 1.0]).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), None: pytest.approx(1980 / 3)}


def test_language_held_out_accuracy(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs = spark.read.parquet(root + "/documents.parquet").withColumn("held_out", language_id.held_out("doc_id"))
    model = language_id.train(spark, docs.filter("not held_out"), rank_file("byte_bpe_multi_50k"))
    got = language_id.identify(spark, docs.filter("held_out"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) > 0.97 * len(got) and all(0 <= r["score"] <= 1 for r in got)
    assert model.predict([None, "12 34", "", "½ ② Ⅷ"]) == (["und"] * 4, [0.0] * 4)


def test_number_signs_split_words_at_little_cost():
    assert language_id.words_of("A\u00bdb \u2461c\u2167\u00e9") == ["a", "b", "c", "\u00e9"]
    text, plain = "\u00e9t\u00e9 \u4f60\u597d " * 20_000, re.compile(r"[^\W\d_]{1,40}").findall

    def seconds(split):
        begun = time.process_time()
        split(text)
        return time.process_time() - begun

    assert min(seconds(language_id.words_of) for _ in range(5)) < 5 * min(seconds(plain) for _ in range(5))


def test_word_chance_sums_over_segmentations():
    model = language_id.Model(["x"], [b" ", b"a", b"b", b"ab", b" a"], np.array([[.1], [.2], [.3], [.25], [.15]]))
    total = model.forward([b" ab"], model.lattice([b" ab"]))[-1][0, 0]
    assert total == pytest.approx(.1 * .2 * .3 + .1 * .25 + .15 * .3)


def brute_spans(text):
    out = []
    for kind, pattern in enumerate((
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", ".", "1", "23", "255", "+", "+1 ", " ", "-", "4111 1111 1111 1111", "(555)", "_", "\u00e9", "0", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 22)))
        assert personal_data.pattern_spans(text) == brute_spans(text), text


def test_field_finds_what_patterns_miss(spark):
    rng = random.Random(1)  # invented numbers and addresses
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    regions = [f"word {number()} word" if i % 2 else f"write x{i}@mail{i}.example.com today" for i in range(80)]
    regions += [f"version {i}.{i} of 20{i}" for i in range(10, 40)]
    weights = personal_data.fit(regions)
    text = "call 555-123-4567 or +1 (212) 555-0100, not version 4.0"
    base, every = personal_data.all_spans(text, weights)
    assert [text[a:b] for _, a, b in base] == ["+1 (212) 555-0100"]
    assert "555-123-4567" in [text[a:b] for _, a, b in every] and set(base) <= set(every)
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(personal_data.find_personal_data(spark, docs, weights)).collect()}
    assert clean == {1: "call <PHONE> or <PHONE>, not version 4.0", 2: None, 3: ""}


def test_field_sees_whole_spans():
    rng = random.Random(1)  # invented numbers and addresses
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    weights = personal_data.fit([f"word {number()} word" if i % 2 else f"write x{i}@mail{i}.example.com today" for i in range(80)]
                                + [f"write to x{i}@mail.example.com" for i in range(81)])
    found = lambda text: [text[a:b] for _, a, b in personal_data.all_spans(text, weights)[1]]
    assert found("write to smith at mail dot university dot edu") == ["smith at mail dot university dot edu"]
    contacts = [f"555-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}" for _ in range(1200)]
    assert found("; ".join(contacts)) == contacts


def test_every_candidate_lies_in_one_region():
    rng = random.Random(4)
    parts = ["word", " ", " ", "  ", "\n", "12", "5551234", "@", " at ", ".", "-", "antidisestablishmentarianism" * 5]
    for _ in range(400):
        text = "".join(rng.choices(parts, [20, 20, 9, 2, 2, 1, 1, 1, 1, 3, 1, 1], k=rng.randint(0, 120)))
        regions = list(personal_data.regions(text))
        assert all(a[1] < b[0] for a, b in zip(regions, regions[1:]))
        tokens = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+|[^\W\d_]+|\s+|.", text, re.S)]
        for sign in re.finditer("[0-9]+|@| at ", text):
            near = [k for k, (a, b) in enumerate(tokens) if a < sign.end() and b > sign.start()]
            first, last = tokens[max(0, near[-1] - 15)][0], tokens[min(len(tokens), near[0] + 16) - 1][1]
            assert any(a <= first and last <= b for a, b in regions), text


def test_field_finds_a_number_without_separators():
    rng = random.Random(1)  # invented numbers
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    weights = personal_data.fit([f"call {number()} today" for _ in range(80)] + [f"version {i}.{i} of 20{i}" for i in range(10, 40)])
    text = "call 5551234567"
    assert [text[a:b] for _, a, b in personal_data.all_spans(text, weights)[1]] == ["5551234567"]
