"""Archives, chats and embeddings against brute-force versions; all rows are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguelens.llm import chat_format, embedding_dedup, links, warc
from leaguelens.llm.links import components


def test_archive_round_trip(spark):
    long = "<p>" + "same page " * 200
    html = [f"<html>{i} {'text ' * i}</html>" for i in range(60)] + [long, long, None, "", "short", "short", long]
    pages = spark.createDataFrame([(i, f"http://host/{i} a", h) for i, h in enumerate(html)], "page_id long, url string, html string").select(
        "page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages.repartition(2))).collect()}
    last = len(html) - 1
    for i, h in enumerate(html):
        data = (h or "").encode()
        revisit = h == long and i != last
        assert got[i]["payload_digest"] == hashlib.sha1(data).hexdigest() and got[i]["payload_bytes"] == len(data)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", last) if revisit else ("response", None))
        assert got[i]["payload"] == (None if revisit else data)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_revisit_names_the_record_it_refers_to():
    records = [warc._record(page, "http://a.example/", b"x" * 1000, refers_to, "2020-01-01T00:00:00Z").decode() for page, refers_to in ((7, None), (3, 7))]
    response, revisit = ({k: v for k, _, v in (line.partition(": ") for line in r.split("\r\n"))} for r in records)
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"] != revisit["WARC-Record-ID"]


def test_only_maximal_conversations_stay(spark):
    said = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "a"}
    rows = [(c, n, "user" if n % 2 == 0 else None, t) for c, text in said.items() for n, t in enumerate(text)]
    rows += [(7, 0, "user", None), (None, 0, "user", "lost"), (2, 0, "user", "a")]
    got = {r["conv_id"]: r for r in chat_format.format_chats(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {c: (r["n_turns"], r["n_equal"]) for c, r in got.items()} == {2: (3, 2), 4: (3, 1), 5: (1, 1), 7: (1, 1)}
    assert got[4]["text"] == "<|im_start|>user\na<|im_end|>\n<|im_start|>unknown\nb<|im_end|>\n<|im_start|>user\nd<|im_end|>\n"


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_CELL", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    x = centres[rng.integers(0, 30, 300)] + rng.normal(size=(300, 8)) * 0.25
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, []]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(310, x[0].tolist(), None)]
    short = [(320 + i, v, 0) for i, v in enumerate([[3.0, 4.0], [3.0, 4.1], [4.0, -3.0], [3.0, 4.0, 0.0]])]
    got = {r["vec_id"]: r for r in embedding_dedup.link_vectors(
        spark, spark.createDataFrame(rows + short, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(link, root, 999).min(axis=1))
    for i in range(300):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (link[i].sum(), root[i], root[i] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in [*range(300, 306), 310]) and link.any()
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(320, 324)] == [(1, 320), (1, 320), (0, 322), (0, 323)]


def test_cells_are_used_only_where_vectors_form_clusters():
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    spread = unit(rng.normal(size=(2000, 64)))
    grouped = unit(unit(rng.normal(size=(16, 64)))[rng.integers(0, 16, 2000)] + rng.normal(size=(2000, 64)) * 0.005)
    reach = (2 - 2 * 0.93) ** 0.5
    assert len(embedding_dedup.fit_cells(spread, 16, 16.0, reach)) == 1
    assert len(embedding_dedup.fit_cells(grouped, 16, 16.0, reach)) == 16


@pytest.mark.parametrize("split", [None, 17])
def test_links_are_the_same_whatever_the_tiles(monkeypatch, split):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 7)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12, 6))[rng.integers(0, 12, 50)] + rng.normal(size=(50, 6)) * 0.1
    x, home = x / np.linalg.norm(x, axis=1, keepdims=True), rng.random(50) < 0.8
    links, root = embedding_dedup.linked_rows(x[:split], None if split is None else x[split:], home, 0.93)
    side = np.arange(50) < (split or 0)
    wanted = (x @ x.T >= 0.93) & (home[:, None] | home) & ~np.eye(50, dtype=bool)
    if split:
        wanted &= side[:, None] != side
    reached = np.linalg.matrix_power(wanted.astype(float) + np.eye(50), 50) > 0
    assert links.tolist() == wanted.sum(axis=1).tolist() and links.any()
    assert root.tolist() == reached.argmax(axis=1).tolist()


@pytest.mark.parametrize("in_one_task", [0, 10, 10**6])
def test_components_of_a_chain_and_a_star(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(links, "TASK_LINKS", in_one_task)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 40)]
    got = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(40)}
