"""Token alignment against whole texts encoded at once and every pair of tokens compared. Texts are made up."""

import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from leaguelens.llm import token_alignment

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def made_texts():
    rng = random.Random(8)
    words = ["the", "token", "isn't", "Straße", "naïve", "你好", "😀", "x1", "3.14", "<|endoftext|>", "</s>", "<0x41>", "(a)", ";\r", "});", "éèpaaux", " "]
    gaps = [" "] * 12 + ["  ", "\n", "\n\n", "\t", " \n ", "\r\n", " ", "\x1c"]
    out = [None, "", " ", "  a", "a ", "\n", "a\n", "▁a", "x" * 3000, "one"]
    for _ in range(70):
        out.append("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 60))))
    return out + out[-3:]


def test_alignment_equals_all_pairs(spark):
    texts = made_texts()
    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    shown, names = token_alignment.shown_bytes(), {i: t for t, i in a.get_vocab().items()}
    want, totals, empty = {}, Counter(), 0
    for n, text in enumerate(texts):
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelled = [bytes(shown[c] for c in names[i]) for i in ids[0]], [
            bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            want[n] = None
            empty += 1
            continue
        spans = []
        for parts in spelled:
            ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
            spans.append(list(zip([0, *ends], ends)))
        links = [(ids[0][i], ids[1][j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        totals.update(links)
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[str(i) for i, (_, e) in zip(x, s) if lo < e <= hi] for x, s in zip(ids, spans)] for lo, hi in zip([0, *cuts], cuts)]
        want[n] = ids, links, groups
    highest = defaultdict(int)
    for (_, j), n in totals.items():
        highest[j] = max(highest[j], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in token_alignment.align_documents(spark, docs, A_FILE, B_FILE).collect()}
    assert len(got) == len(texts) and 3 <= empty < 20
    for n, r in got.items():
        if want[n] is None:
            assert tuple(r)[1:] == (0,) * 6 + (None,), texts[n]
            continue
        ids, links, groups = want[n]
        assert r["groups"] == ";".join("|".join(map(",".join, g)) for g in groups), texts[n]
        assert tuple(r)[1:7] == (len(ids[0]), len(ids[1]), len(groups), len(links), sum(totals[x] == highest[x[1]] for x in links),
                                 sum(totals[x] for x in links)), texts[n]
    assert token_alignment.align_documents(spark, docs.limit(0), A_FILE, B_FILE).count() == 0
