"""Data-quality and bookkeeping reports over the pull logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import columns as C
from leaguelens.sources.tables import GRAIN


def registry_league_keys(registry: DataFrame, years: Iterable[int]) -> DataFrame:
    """League keys registered for the chosen season years (every matching registration)."""
    return (registry.where(F.col("year").isin(list(years)))
            .select(C.league_key("game_id", "league_id").alias("league_key")).distinct())


def registry_keys(registry: DataFrame) -> DataFrame:
    """Each registration with its league key."""
    return registry.select("entry_pos", C.league_key("game_id", "league_id").alias("league_key"))


def filter_season(df: DataFrame, registry: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows of the leagues registered for the chosen years; no match gives no rows."""
    return df.join(registry_league_keys(registry, years), "league_key", "left_semi")


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenates batches by column name; a column missing from a batch is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def grain_report(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Per pull: rows minus distinct rows, and keys that hold more than one distinct row."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("league_key", "pulled_at", *key).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum(F.col("_copies") - 1).alias("_extra"))
    per_pull = per_key.groupBy("league_key", "pulled_at").agg(
        F.sum("_extra").cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("conflicting_keys"))
    return (per_pull.where((F.col("repeated_rows") > 0) | (F.col("conflicting_keys") > 0))
            .select(F.lit(table_name).alias("table_name"), "league_key", "pulled_at", "repeated_rows",
                    "conflicting_keys"))


def grain_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """grain_report of each table under its grain key, combined."""
    return union_batches([grain_report(df, name, GRAIN[name]) for name, df in tables.items()])


def stat_corrections(player_stats: DataFrame) -> DataFrame:
    """Player-weeks whose points changed between the league's latest pull and the previous pull
    that held them."""
    rows = player_stats.select("league_key", "pulled_at", "player_key", "week", "points").distinct()
    latest = rows.groupBy("league_key").agg(F.max("pulled_at").alias("_latest"))
    rows = rows.join(latest, "league_key")
    new = rows.where(F.col("pulled_at") == F.col("_latest")).select(
        "league_key", "player_key", "week", F.col("pulled_at").alias("new_pulled_at"),
        F.col("points").alias("new_points"))
    old = (rows.where(F.col("pulled_at") < F.col("_latest"))
           .groupBy("league_key", "player_key", "week")
           .agg(F.max("pulled_at").alias("old_pulled_at"),
                F.max_by("points", "pulled_at").alias("old_points")))
    return (new.join(old, ["league_key", "player_key", "week"])
            .where(~F.col("old_points").eqNullSafe(F.col("new_points")))
            .select("league_key", "player_key", "week", "old_pulled_at", "new_pulled_at", "old_points",
                    "new_points"))


def league_season_summary(standings: DataFrame, scores: DataFrame, rosters: DataFrame,
                          player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """One line per league: teams, weeks, matchups, rostered players, player-weeks and picks.

    Each table is reduced to one row per league first, then the five are stacked and combined
    in a single aggregate instead of a chain of outer joins.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("int")
    parts = [
        standings.groupBy("league_key").agg(F.count(F.lit(1)).alias("teams"))
        .select("league_key", "teams", none.alias("weeks"), zero.alias("matchups"), zero.alias("players"),
                zero.alias("player_weeks"), zero.alias("picks")),
        scores.groupBy("league_key").agg(F.max("week").alias("weeks"), F.count(F.lit(1)).alias("matchups"))
        .select("league_key", zero.alias("teams"), "weeks", "matchups", zero.alias("players"),
                zero.alias("player_weeks"), zero.alias("picks")),
        rosters.groupBy("league_key").agg(F.countDistinct("player_key").alias("players"))
        .select("league_key", zero.alias("teams"), none.alias("weeks"), zero.alias("matchups"), "players",
                zero.alias("player_weeks"), zero.alias("picks")),
        player_stats.groupBy("league_key").agg(F.count(F.lit(1)).alias("player_weeks"))
        .select("league_key", zero.alias("teams"), none.alias("weeks"), zero.alias("matchups"),
                zero.alias("players"), "player_weeks", zero.alias("picks")),
        draft_results.groupBy("league_key").agg(F.count(F.lit(1)).alias("picks"))
        .select("league_key", zero.alias("teams"), none.alias("weeks"), zero.alias("matchups"),
                zero.alias("players"), zero.alias("player_weeks"), "picks"),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("league_key").agg(
        F.sum("teams").cast("bigint").alias("teams"), F.max("weeks").cast("int").alias("weeks"),
        F.sum("matchups").cast("bigint").alias("matchups"), F.sum("players").cast("bigint").alias("players"),
        F.sum("player_weeks").cast("bigint").alias("player_weeks"), F.sum("picks").cast("bigint").alias("picks"))
