"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins by their measured size
# (broadcasting only small sides) and splits skewed partitions, such as a league polled all
# season.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "leaguelens",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster (`spark.checkpoint.dir`) for checkpoints and
    intermediate tables.

    When none is set, a local session (one machine) gets a new temporary folder; a cluster
    session must name a shared folder, since a machine-local one would not survive a lost
    executor.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; stateful jobs keep data there")
        directory = tempfile.mkdtemp(prefix="leaguelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no more than its own tasks, and a table used
    several times is computed once.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
