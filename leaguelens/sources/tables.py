"""The flat pull-log tables.

Each table holds every pull of a league side by side, told apart by `pulled_at`. Most reports
read a league's latest pull of a table, with whole-row repeats (batches written twice) counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PULL_TABLES = ("stat_categories", "standings", "scores", "rosters", "player_stats", "draft_results")

# Grain of each table within one pull of a league: rows equal on these columns are copies.
GRAIN = {
    "stat_categories": ["stat_id"],
    "standings": ["team_key"],
    "scores": ["week", "matchup_pos"],
    "rosters": ["player_key", "week"],
    "player_stats": ["player_key", "week"],
    "draft_results": ["pick"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_pull(df: DataFrame, league_col: str = "league_key", pull_col: str = "pulled_at") -> DataFrame:
    """Rows of each league's greatest `pulled_at`, whole-row repeats once.

    Rows that are compared with each other are dealt by their keys, so neither a league nor a file
    fills a task.
    """
    if pull_col not in df.columns:
        return df.dropDuplicates()
    return deal_by_keys(latest_rows(df, league_col, pull_col)).dropDuplicates()


def latest_rows(df: DataFrame, league_col: str = "league_key", pull_col: str = "pulled_at") -> DataFrame:
    """Rows of each league's greatest `pulled_at`, with any repeats.

    The per-league maximum is a map-side-combined aggregate with one small row per league, so it is
    broadcast and rows of older pulls go while the table is read.
    """
    latest = df.groupBy(league_col).agg(F.max(pull_col).alias(pull_col))
    return df.join(F.broadcast(latest), [league_col, pull_col], "left_semi")


def deal_by_keys(df: DataFrame) -> DataFrame:
    """Rows dealt to all shuffle partitions by their text, whole-number and time columns.

    The number is given, since adaptive execution would merge partitions by their compressed size, which
    is a small part of what repetitive rows take in memory.
    """
    keys = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.IntegralType, T.TimestampType))]
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def pull_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A table read as each league's latest pull.

    With `columns`, only those (plus the league, pull and grain key) are read. Rows equal on the
    grain key within a pull are copies, so deduplicating the projection keeps exactly one row per
    distinct full row, and the scan reads only the needed columns.
    """
    df = read_table(spark, root, name)
    if columns is not None:
        keep = ["league_key", "pulled_at", *GRAIN.get(name, []), *columns]
        df = df.select(*[c for c in dict.fromkeys(keep) if c in df.columns])
    return latest_pull(df)


def without_pull(df: DataFrame) -> DataFrame:
    return df.drop("pulled_at")
