"""Connected components of links between rows, without collecting them anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.tables import stored


# Links that one task contracts in memory (16 bytes each).
TASK_LINKS = 1_000_000


def _within_a_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each linked id with the smallest id it reaches."""
    pairs = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs))
        ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        yield pa.RecordBatch.from_pydict({"id": ids, "root": ids[local_roots(len(ids), at[:len(a)], at[len(a):])]})


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: `id, component_id` for every id in `links` (`a`, `b`).

    Each round points every node to its least neighbour by a hashed order and contracts the links,
    which removes a constant share of the nodes whatever the shape of a component. A node is a pair
    of its hash and id, so distinct ids never merge. Every round is a stored table. Once no more than
    `TASK_LINKS` links are left, one task contracts them all.
    """
    node = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    edges = stored(links.filter("a <> b").select(node("a").alias("a"), node("b").alias("b")).distinct(), "links")
    labels = None
    while left := edges.count():
        if left <= TASK_LINKS:
            solved = edges.select("a.id", "b.id").toDF("a", "b").repartition(1).mapInArrow(_within_a_task, "id long, root long")
            parents = stored(solved.select(node("id").alias("node"), node("root").alias("parent")), "parents")
        else:
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("node.id").alias("id"), F.col("parent").alias("label"))
            if left <= TASK_LINKS:
                return labels.select("id", F.col("label.id").alias("component_id"))
        else:
            labels = labels.join(parents, labels["label"] == parents["node"], "left").select(
                "id", F.coalesce("parent", "label").alias("label"))
        labels = stored(labels, "labels")
        if left <= TASK_LINKS:
            break
        ends = edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
        ends = ends.join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
        edges = stored(ends.filter("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).limit(0)
    least = stored(labels.groupBy("label").agg(F.min("id").alias("component_id")), "component-ids")
    return labels.join(least, "label").select("id", "component_id")


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least index that each of `size` nodes reaches over the links a-b of one block."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
