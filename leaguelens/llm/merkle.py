"""A Merkle manifest of a dataset: one root digest, and for each row the path that proves it.

Each group of rows (a language, say) has a tree of its own, and the groups' roots have one above them.
A level's nodes meet their siblings by equijoins on computed places: the own place with its last
bit flipped in binary trees, otherwise the places at each offset within the run of siblings. The
first of each run then becomes the parent. The paths go down again from parents to children, so
a row's path costs one join a level whatever the number of rows.

To check a copy of the data later, hash its rows with `row_digest` and `fold` them with the paths kept
in the manifest; where the result is not the manifest's root, the row has changed.

Rules for odd input: null values and a null group count as values of their own. Rows are ordered by
group, key and digest, so repeated rows and null keys have places too. An empty table has no rows in
its manifest. Digests are lower-case hexadecimal SHA-256 values of hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.tables import stored


def row_digest(fields: list[str | Column]) -> Column:
    """Digest of the fields' values, each written as its length in bytes and the value (`-` if null)."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along a path of `before, after` (digests of its siblings)."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(F.lower(F.hex(step["before"])), node, F.lower(F.hex(step["after"]))), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the row to the root."""
    none = F.lit("").cast("binary")
    siblings = F.aggregate(path, none, lambda seen, step: F.concat(seen, step["before"], step["after"]))
    return F.sha2(F.lower(F.hex(siblings)), 256)


def placed(rows: DataFrame) -> DataFrame:
    """Number the rows (`tree, key, node` and others) of each tree: `place` from 0, and the tree's size `n`.

    Ranges of rows are sorted apart. A small table with one row for each tree of each range says
    where its first row lies, so a tree that holds most rows is spread over all tasks.
    """
    ranged = stored(rows.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node").withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "ranged-rows")
    starts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size")).selectExpr(
        "tree", "part", "sum(size) over (partition by tree order by part) - size - first as shift", "sum(size) over (partition by tree) as n")
    return ranged.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("key", "part", "at", "shift")


def parents(nodes: DataFrame, arity: int) -> DataFrame:
    """The next level: `tree, place, n, node, children`, for trees that still have several nodes."""
    level = nodes.filter("n > 1")
    child = F.struct(*[c for c in nodes.columns if c not in ("tree", "place", "n", "children")])
    run = level.filter(F.col("place") % arity == 0).select("tree", "place", "n", child.alias("child_0"))
    for slot in range(1, arity):
        first = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot
        siblings = level.filter(F.col("place") % arity == slot).select("tree", first.alias("place"), child.alias(f"child_{slot}"))
        run = run.join(siblings, ["tree", "place"], "left")
    slots = [f"child_{slot}" for slot in range(arity)]
    joined = F.concat(*[F.coalesce(F.lower(F.hex(f"{c}.node")), F.lit("")) for c in slots])
    return run.select("tree", F.expr(f"place div {arity}").alias("place"), F.ceil(F.col("n") / arity).alias("n"),
                      F.unhex(F.sha2(joined, 256)).alias("node"), F.filter(F.array(*slots), lambda c: c.isNotNull()).alias("children"))


def grow(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of all trees, from the leaves (`tree, key, node` and what they carry) up."""
    levels = [stored(placed(leaves), "tree-leaves")]
    widest = levels[0].agg(F.max("n")).first()[0] or 0
    while widest > 1:
        levels.append(stored(parents(levels[-1], arity), "tree-level"))
        widest = -(-widest // arity)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """`tree, node` of each tree's root. A tree ends at the level where it has one node."""
    tops = [level.filter("n = 1").select("tree", "node") for level in levels]
    return reduce(DataFrame.unionByName, tops)


def with_paths(levels: list[DataFrame], arity: int) -> DataFrame:
    """The leaves with their `path` to the root of their tree."""
    none = F.lit("").cast("binary")
    joined = lambda nodes: F.aggregate(nodes, none, lambda seen, c: F.concat(seen, c["node"]))
    start = F.array().cast("array<struct<before: binary, after: binary>>").alias("path")
    below = None  # nodes of the level below the last one, with their paths
    for level in reversed(levels[1:]):
        paths = level.filter("n = 1").select("tree", "place", start)
        if below is not None:
            paths = paths.unionByName(below.select("tree", "place", "path"))
        slots = F.transform("children", lambda c, slot: F.struct(
            slot.alias("slot"), c.alias("child"), joined(F.slice("children", F.lit(1), slot)).alias("before"),
            joined(F.slice("children", slot + 2, F.lit(arity))).alias("after")))
        below = level.select("tree", "place", slots.alias("slots")).join(paths, ["tree", "place"]).select(
            "tree", "place", "path", F.inline("slots")).select(
            "tree", (F.col("place") * arity + F.col("slot")).alias("place"), "child.*",
            F.concat(F.array(F.struct("before", "after")), "path").alias("path"))
    alone = levels[0].filter("n = 1").drop("n").withColumn("path", start)
    return (alone if below is None else alone.unionByName(below)).drop("place")


def manifest(rows: DataFrame, fields: list[str], group: str, key: str, kept: list[str] | None = None, arity: int = 2) -> DataFrame:
    """Each row's `leaf` (digest of its `fields`), its group's `subroot`, the dataset's `root` and its `path`.

    Groups are ordered by their value as text, null first; within a group rows are ordered by `key`.
    The columns in `kept` (default: the key) come along as they are.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.unhex(row_digest(fields)).alias("node"),
                         F.struct(*[F.col(c) for c in kept or [key]]).alias("row"))
    levels = grow(leaves, arity)
    subroots = roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.col("tree").alias("name"))
    upper = grow(subroots, arity)
    above = with_paths(upper, arity).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("above"))
    top = roots(upper).first()  # one row, or none for an empty table
    text = lambda digest: F.lower(F.hex(digest))
    return with_paths(levels, arity).join(above, "tree").select(
        "row.*", text("node").alias("leaf"), text("subroot").alias("subroot"), F.lit(top["node"].hex() if top else None).cast("string").alias("root"),
        F.concat("path", "above").alias("path"))
