"""Shared helpers: intermediate tables in the cluster's shared folder, and block counts by size."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.session import stored

__all__ = ["block_count", "few_rows", "release", "resident", "stored", "text_bytes"]

BLOCK_BYTES = 16 << 20
FEW_ROWS = 256

_resident: dict[Hashable, Any] = {}


def resident(key: Hashable, build: Callable[[], Any]) -> Any:
    """A large object, such as a vocabulary or model, kept for all tasks of a Python worker.

    Workers outlive jobs, so only the latest object stays; the one before it is let go first.
    """
    if key not in _resident:
        _resident.clear()
        _resident[key] = build()
    return _resident[key]


def release() -> None:
    """Let go of what `resident` keeps, before other work of this Python worker that needs the memory."""
    _resident.clear()


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches.

    Spark hands over thousands of long texts at once. What is made of them, and the batch that goes back,
    would take several times that memory in the Python worker and in the executor.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, FEW_ROWS):
            yield batch.slice(start, FEW_ROWS)


def block_count(spark: SparkSession, total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks keep each below `block_bytes`, with one for every shuffle partition at least.

    Blocks exchange packed parts with each other, so no more blocks than needed are made.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, math.ceil(total_bytes / block_bytes))


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Size of a text column in bytes."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
