"""The manifest against trees built in plain Python. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from leaguelens.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, arity):
    """Root, and for each leaf the levels of (siblings before, siblings after)."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    paths[leaf].append(([nodes[k] for k in run if k < i], [nodes[k] for k in run if k > i]))
        nodes, spans = [digest(*[nodes[i] for i in run]) for run in runs], [sum((spans[i] for i in run), []) for run in runs]
    return nodes[0], paths


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("arity, sizes", [(2, {None: 1, "de": 2, "en": 23, "é": 8}), (3, {"de": 10, "en": 9}), (4, {None: 17}), (2, {"x": 1})])
def test_manifest_equals_plain_trees(spark, arity, sizes):
    rows, groups = [], {}
    for lang in sorted(sizes, key=lambda k: (k is not None, (k or "").encode())):
        for i in range(sizes[lang]):
            rows.append((len(rows) if i != 3 else None, lang, None if i % 5 == 1 else f"text é {i}" * (i % 4)))
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    want, tops = {}, []
    for lang, members in groups.items():
        members.sort(key=lambda r: (r[0] is not None, r[0]))
        root, paths = tree([leaf(r) for r in members], arity)
        tops.append(root)
        want.update({r: [root, path] for r, path in zip(members, paths)})
    root, above = tree(tops, arity)
    extra = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("node", F.lit(1)).withColumn("path", F.lit("x"))
    got = merkle.manifest(extra.repartition(3), ["doc_id", "lang", "text"], "lang", "doc_id", ["doc_id", "lang", "text"], arity)
    got = got.withColumn("proof", merkle.path_digest(F.col("path"))).withColumn("same", merkle.fold(F.col("leaf"), F.col("path"))).withColumn(
        "other", merkle.fold(F.sha2(F.lit("changed"), 256), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        row = (r["doc_id"], r["lang"], r["text"])
        subroot, path = want[row]
        path = path + above[list(groups).index(r["lang"])]
        assert (r["leaf"], r["subroot"], r["root"], r["same"]) == (leaf(row), subroot, root, root)
        assert r["proof"] == digest(*[x for before, after in path for x in before + after]) and r["other"] != root


def test_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "a")] * 3, "doc_id long, lang string")
    got = merkle.manifest(rows, ["doc_id", "lang"], "lang", "doc_id").collect()
    one = leaf((1, "a"))
    assert len(got) == 3 and {r["root"] for r in got} == {digest(digest(one, one), digest(one))}
    assert merkle.manifest(rows.limit(0), ["doc_id", "lang"], "lang", "doc_id").count() == 0
