"""Shipping Python helpers to executors.

Modules that define grouped-map or pandas functions register themselves here, so their
functions travel to the Python workers by value and the workers need no installed copy of
the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def python_parallelism(spark) -> int:
    """Partitions for a CPU-heavy grouped pandas step: at least one per core.

    Adaptive execution merges small shuffle partitions by bytes, which suits JVM operators but
    would leave Python-heavy groups in one worker; an explicit partition count is kept as is.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(cores, configured)
