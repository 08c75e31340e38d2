"""Near duplicates among embedding vectors.

Spherical k-means divides the directions into cells, where a label has many vectors and they form
clusters. Vectors of one label and cell are compared in blocks by cosine, and of each group of linked
vectors the one with the smallest id is kept. A vector close to the border of an earlier cell also
visits that cell, by a bound that no pair within the threshold can escape, so cells never cost a link.

Rules for odd input: vectors that are null, zero or hold null or non-finite components, and those
without a label, link with nothing and are kept. Vectors of different lengths never link; each length
has cells of its own. Equal vectors link with each other. `vec_id` is unique.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.links import components, local_roots
from leaguelens.llm.tables import stored

# A task holds two blocks of vectors and compares them tile by tile. Blocks of long vectors have fewer rows.
BLOCK_ROWS = 65536
BLOCK_BYTES = 16 << 20
TILE_ROWS = 1024
ROWS_PER_CELL = 65536
MAX_CELLS = 256


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Unit centroids of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def unit_vectors(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as rows of doubles scaled to length 1, and which of them are finite and not zero."""
    x = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    good = np.isfinite(x).all(axis=1) & x.any(axis=1)
    x = np.where(good[:, None], x, 1.0)
    # Divided by the greatest component first, so that no square overflows or vanishes.
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x, good


def visited_cells(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's home cell, and the cells it visits: its home and each earlier one within `reach` of it."""
    rows, near = np.arange(len(x)), x @ centres.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    gap = near[rows, home][:, None] - near
    visits = (gap <= reach * apart[home] + 1e-12) & (np.arange(len(centres)) < home[:, None])
    visits[rows, home] = True
    return home, visits


def fit_cells(sample: np.ndarray, cells: int, blocks: float, reach: float) -> np.ndarray:
    """Centroids that divide vectors of one length whose largest label fills `blocks` blocks.

    Cells only pay where the vectors form clusters. Spread evenly over many directions, a vector is close
    to the borders of half the cells and would be sent to each; then one cell holds all.
    """
    whole = np.eye(1, sample.shape[1])
    if len(sample) < cells or cells == 1:
        return whole
    centres = spherical_kmeans(sample, cells)
    visits = visited_cells(sample, centres, reach)[1].sum(axis=1).mean()
    return centres if visits * max(1.0, visits * blocks / cells) < blocks else whole


def linked_rows(x: np.ndarray, y: np.ndarray | None, home: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row and the least row it reaches, among the pairs of `x` with `y` (without `y`: within `x`).

    The rows of `y` count on after those of `x`. Pairs are compared tile by tile, and only those of
    which one is at home.
    """
    first = 0 if y is None else len(x)
    y = x if y is None else y
    size = first + len(y)
    links, root = np.zeros(size, np.int64), np.arange(size)
    for i in range(0, len(x), TILE_ROWS):
        low = np.arange(i, min(i + TILE_ROWS, len(x)))
        ends = [(np.arange(size), root)]
        for j in range(0 if first else i, len(y), TILE_ROWS):
            high = np.arange(j, min(j + TILE_ROWS, len(y)))
            close = x[low] @ y[high].T >= threshold
            if not close.any():
                continue
            high += first
            close &= home[low][:, None] | home[high]
            if not first:
                close &= low[:, None] < high
            links[low] += close.sum(axis=1)
            links[high] += close.sum(axis=0)
            # Within a tile, as many links as rows say who reaches whom.
            a, b = np.nonzero(close)
            both = np.concatenate([low, high])
            ends.append((both, both[local_roots(len(both), a, b + len(low))]))
        if len(ends) > 1:
            root = local_roots(size, *(np.concatenate(e) for e in zip(*ends)))
    return links, root


def link_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, sample: int = 20_000) -> DataFrame:
    """`vec_id, n_links, component_id, kept` for each row of `vec_id, embedding, label`.

    The centroids are fitted on about `sample` vectors; every vector is assigned and compared.
    """
    rows = vectors.filter("label is not null and size(embedding) > 0").select("vec_id", "label", "embedding", F.size("embedding").alias("width"))
    per_label = rows.groupBy("width", "label").count()
    counts = {r["width"]: r for r in per_label.groupBy("width").agg(F.sum("count").alias("all"), F.max("count").alias("most")).collect()}
    blocks = {n: r["most"] / min(BLOCK_ROWS, max(1, BLOCK_BYTES // (4 * n))) for n, r in counts.items()}
    divided = [n for n in counts if blocks[n] > 1]
    share = min(1.0, sample / max(sum(counts[n]["all"] for n in divided), 1)) if divided else 0.0
    chosen = rows.filter(F.col("width").isin(divided) & (F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= F.lit(1_000_003 * share)))
    fitted: dict[int, list] = {n: [] for n in divided}
    for r in chosen.select("embedding").toLocalIterator() if divided else ():
        fitted[len(r["embedding"])].append(r["embedding"])
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    centres = {n: np.eye(1, n) for n in counts}
    for n, found in fitted.items():
        if found:
            x, good = unit_vectors(pa.array(found, pa.list_(pa.float64())), n)
            centres[n] = fit_cells(x[good], min(MAX_CELLS, math.ceil(counts[n]["most"] / ROWS_PER_CELL)), blocks[n], reach)

    def assign(batches):
        for whole in batches:
            widths = whole.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                batch = whole.take(pa.array(np.flatnonzero(widths == width)))
                x, good = unit_vectors(batch.column("embedding"), width)
                home, visits = visited_cells(x, centres[width], reach)
                row, cell = np.nonzero(visits & good[:, None])
                visitors = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*visitors.columns, pa.array(cell), pa.array(home[row] == cell)],
                                                 names=[*visitors.schema.names, "cell", "home"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = stored(rows.mapInArrow(assign, f"{kinds}, cell long, home boolean"), "cells")
    in_block = F.least(F.lit(BLOCK_ROWS), F.greatest(F.lit(1), F.floor(F.lit(BLOCK_BYTES) / (4 * F.col("width")))))
    sizes = stored(placed.groupBy("label", "width", "cell").agg(F.count("*").alias("n")).select(
        "label", "width", "cell", F.ceil(F.col("n") / in_block).alias("n_blocks")), "cell-blocks")
    # A cell's rows are dealt to blocks, and each row goes to the task of its block and every other.
    dealt = placed.join(sizes, ["label", "width", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "n_blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    dealt = dealt.select("label", "width", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "vec_id", "embedding", "home")

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        of_low = pc.equal(table.column("block"), low)
        parts = [table] if low == high else [table.filter(of_low), table.filter(pc.invert(of_low))]
        x = [unit_vectors(p.column("embedding").combine_chunks(), table.column("width")[0].as_py())[0] for p in parts]
        ids, home = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("vec_id", "home"))
        links, root = linked_rows(x[0], x[1] if len(x) > 1 else None, home, threshold)
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "n": links[linked], "root": ids[root[linked]]})

    found = stored(dealt.groupBy("label", "width", "cell", "low", "high").applyInArrow(compare, "vec_id long, n long, root long"), "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    degrees = found.groupBy(F.col("vec_id").alias("id")).agg(F.sum("n").alias("n_links")).join(groups, "id", "left")
    return vectors.select("vec_id").join(degrees, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
