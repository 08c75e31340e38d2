"""Current tables: all pulls merged so each key keeps its latest pulled version.

Merging is associative and idempotent (greatest pulled_at per key, whole-row repeats once), so
pulls may arrive in any order or batch split. A merge writes ordinary Parquet tables to a new
folder and only reads the folder of the merge before it; after a stop, run it again into another
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_KEYS = {
    "player_stats": ["league_key", "player_key", "week"],
    "rosters": ["league_key", "player_key", "week"],
    "scores": ["league_key", "week", "matchup_pos"],
    "standings": ["team_key"],
    "draft_results": ["league_key", "pick"],
}


def latest_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row with the greatest pulled_at (ties broken by the row's values, so the
    choice is the same in every order)."""
    rest = [c for c in df.columns if c not in key and c != "pulled_at"]
    best = F.max(F.struct("pulled_at", *rest)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best.pulled_at", *[F.col(f"_best.`{c}`").alias(c) for c in rest]) \
        .select(*df.columns)


def merge_pulls(incoming: DataFrame, key: list[str], current: DataFrame | None = None) -> DataFrame:
    """The current table after merging incoming pulls into it."""
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return latest_by_key(rows, key)


def write_current_tables(pulls: dict[str, DataFrame], out_dir: str, previous_dir: str | None = None) -> dict[str, DataFrame]:
    """Merges each table's pulls into its table below `previous_dir`, if given, and writes it to the new
    folder `out_dir`. Returns the written tables."""
    written = {}
    for name, incoming in pulls.items():
        read = incoming.sparkSession.read
        current = read.parquet(f"{previous_dir.rstrip('/')}/{name}") if previous_dir else None
        target = f"{out_dir.rstrip('/')}/{name}"
        merge_pulls(incoming, CURRENT_KEYS[name], current).write.mode("errorifexists").parquet(target)
        written[name] = read.parquet(target)
    return written
