"""Roster reports: filters, ownership, transactions, stints, trades, bench and lineups."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.functions import columns as C
from leaguelens.functions.udf import python_parallelism, ship_by_value
from leaguelens.operators import games as G

ship_by_value(__name__)


def distinct_players(rosters: DataFrame) -> DataFrame:
    """Distinct rostered player keys per league."""
    return rosters.select("league_key", "player_key").distinct()


def filter_weeks(df: DataFrame, max_week: int = 1) -> DataFrame:
    """Rows of weeks 1 to `max_week` inclusive (a partition filter when `week` partitions the data)."""
    return df.where(F.col("week").between(1, max_week))


def filter_teams(rosters: DataFrame, teams: DataFrame | Iterable[str] | str | None = None) -> DataFrame:
    """Roster rows of the chosen teams: all teams when `teams` is empty, else one key, a list of
    keys, or a frame with a `team_key` column (matched by a semi join, so it may be large)."""
    if teams is None:
        return rosters
    if isinstance(teams, DataFrame):
        if teams.isEmpty():
            return rosters
        keys = teams.select(F.col("team_key").alias("manager_key")).distinct()
        return rosters.join(keys, "manager_key", "left_semi")
    if isinstance(teams, str):
        teams = [teams]
    teams = list(teams)
    if not teams:
        return rosters
    return rosters.where(F.col("manager_key").isin(teams))


def with_owner(rosters: DataFrame, standings: DataFrame) -> DataFrame:
    """Roster rows with the owner of the rostering team (NULL when the team has no standings)."""
    owners = standings.select("league_key", F.col("team_key").alias("manager_key"), "owner").distinct()
    return rosters.join(owners, ["league_key", "manager_key"], "left")


def weeks_owned(rosters: DataFrame, standings: DataFrame) -> DataFrame:
    """Rows with an owner per roster-side player name; namesakes add up and bench weeks count."""
    r = with_owner(rosters.select("league_key", "manager_key", "player_name"), standings)
    return (r.where(F.col("player_name").isNotNull())
            .groupBy("league_key", "player_name")
            .agg(F.count("owner").alias("total_weeks_owned")))


def team_game_of_rows(rosters: DataFrame, scores: DataFrame) -> DataFrame:
    """Roster rows with their team's game of that week: number, points and result."""
    tg = G.team_games(scores, ordered=False).select(
        "league_key", F.col("team_key").alias("manager_key"), "week", "game_reference",
        "actual_points", "proj_points", "winner_key", "is_consolation", "is_playoffs")
    # Games grow with the leagues, however small their files are, so they are merged, not broadcast.
    j = rosters.join(tg.hint("merge"), ["league_key", "manager_key", "week"], "left")
    return j.withColumn("game_result", C.game_result("manager_key", "winner_key"))


def game_owners(rosters: DataFrame, standings: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct non-NULL (league, game, owner) seen on roster rows.

    A team's week has one game and the same owners on all its rows, so it is looked up once.
    """
    r = rosters.select("league_key", "manager_key", "week").distinct()
    r = with_owner(r, standings)
    r = team_game_of_rows(r, scores)
    return (r.select("league_key", "game_reference", "owner")
            .where(F.col("game_reference").isNotNull() & F.col("owner").isNotNull()).distinct())


def owner_opponents(rosters: DataFrame, standings: DataFrame, scores: DataFrame) -> DataFrame:
    """Each owner in a game paired with the game's other owner, from owners seen on roster rows.

    A game holds at most its two teams' owners, so they are paired within the game's one row.
    """
    games_ = game_owners(rosters, standings, scores).groupBy("league_key", "game_reference").agg(F.collect_set("owner").alias("owners"))
    pairs = games_.select("league_key", "game_reference", "owners", F.explode("owners").alias("owner"))
    return (pairs.select("league_key", "game_reference", "owner", F.explode("owners").alias("owner_opponent"))
            .where(F.col("owner") != F.col("owner_opponent")))


def distinct_owner_pairs(rosters: DataFrame, standings: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct (team, owner) pairs of standings and (game, owner) pairs of roster rows, tagged."""
    teams = standings.select(F.lit("team").alias("kind"), "league_key", F.col("team_key").alias("id"),
                             "owner").distinct()
    games_ = game_owners(rosters, standings, scores).select(
        F.lit("game").alias("kind"), "league_key", F.col("game_reference").cast("string").alias("id"), "owner")
    return teams.unionByName(games_)


def bye_week_starts(rosters: DataFrame) -> DataFrame:
    """Players started in a lineup slot during their bye week."""
    return (rosters.where(F.col("bye_week") & ~C.is_bench("pos"))
            .select("league_key", F.col("manager_key").alias("team_key"), "week", "player_key", "pos"))


def _with_points(rosters: DataFrame, player_stats: DataFrame) -> DataFrame:
    pts = player_stats.select("league_key", "player_key", "week", "points")
    return (rosters.join(pts, ["league_key", "player_key", "week"], "left")
            .withColumn("points", F.coalesce("points", F.lit(0.0))))


def bench_points(rosters: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Points scored by benched players per team and week."""
    r = _with_points(rosters.select("league_key", "manager_key", "week", "player_key", "pos"), player_stats)
    bench = C.is_bench("pos")
    return r.groupBy("league_key", F.col("manager_key").alias("team_key"), "week").agg(
        F.count(F.when(bench, 1)).alias("bench_players"),
        F.coalesce(F.sum(F.when(bench, F.col("points"))), F.lit(0.0)).alias("bench_points"))


def roster_transactions(rosters: DataFrame) -> DataFrame:
    """Adds and drops per team between consecutive weeks in which the team has roster rows."""
    slots = rosters.select("league_key", "manager_key", "week", "player_key").distinct()
    team_weeks = slots.select("league_key", "manager_key", "week").distinct()
    prev_week = team_weeks.withColumn("week", F.col("week") + 1)
    next_week = team_weeks.withColumn("week", F.col("week") - 1)
    keys = ["league_key", "manager_key", "week", "player_key"]
    adds = (slots.join(prev_week, ["league_key", "manager_key", "week"], "left_semi")
            .join(slots.withColumn("week", F.col("week") + 1), keys, "left_anti")
            .withColumn("action", F.lit("add")))
    drops = (slots.join(next_week, ["league_key", "manager_key", "week"], "left_semi")
             .join(slots.withColumn("week", F.col("week") - 1), keys, "left_anti")
             .withColumn("week", F.col("week") + 1)
             .withColumn("action", F.lit("drop")))
    return adds.unionByName(drops).select("league_key", F.col("manager_key").alias("team_key"), "week",
                                          "player_key", "action")


def roster_stints(rosters: DataFrame) -> DataFrame:
    """Maximal runs of consecutive weeks a player spent on one fantasy team."""
    slots = rosters.select("league_key", "player_key", "manager_key", "week").distinct()
    run = Window.partitionBy("league_key", "player_key", "manager_key").orderBy("week")
    slots = slots.withColumn("_run", F.col("week") - F.row_number().over(run))
    out = slots.groupBy("league_key", "player_key", "manager_key", "_run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    return out.select("league_key", "player_key", F.col("manager_key").alias("team_key"), "first_week",
                      "last_week", (F.col("last_week") - F.col("first_week") + 1).alias("weeks"))


def trade_detection(rosters: DataFrame) -> DataFrame:
    """Players on one fantasy team in week w - 1 and on a different one in week w."""
    cur = rosters.select("league_key", "player_key", "week", F.col("manager_key").alias("to_team")).distinct()
    prev = rosters.select("league_key", "player_key", (F.col("week") + 1).alias("week"),
                          F.col("manager_key").alias("from_team")).distinct()
    return (cur.join(prev, ["league_key", "player_key", "week"])
            .where(F.col("from_team") != F.col("to_team"))
            .select("league_key", "player_key", "week", "from_team", "to_team"))


def ownership_rates(rosters: DataFrame) -> DataFrame:
    """Share of a season's leagues with rosters that week that rostered each player."""
    r = rosters.select(C.game_id_of_league("league_key").alias("game_id"), "week", "league_key", "player_key")
    owned = r.distinct().groupBy("game_id", "week", "player_key").agg(F.count(F.lit(1)).alias("leagues"))
    active = (r.select("game_id", "week", "league_key").distinct()
              .groupBy("game_id", "week").agg(F.count(F.lit(1)).alias("league_weeks")))
    return (owned.join(active, ["game_id", "week"])
            .withColumn("rate", F.col("leagues") / F.col("league_weeks"))
            .select("game_id", "week", "player_key", "leagues", "league_weeks", "rate"))


def top_rostered_players(rosters: DataFrame, k: int = 10) -> DataFrame:
    """The `k` players rostered by most leagues in each season (a top-k report).

    `row_number() <= k` plans as a window group limit, which trims each task's rows before the
    shuffle, so even a season holding most rows sends only k candidates per task.
    """
    r = rosters.select(C.game_id_of_league("league_key").alias("game_id"), "league_key", "player_key").distinct()
    counts = r.groupBy("game_id", "player_key").agg(F.count(F.lit(1)).alias("leagues"))
    order = Window.partitionBy("game_id").orderBy(F.desc("leagues"), F.asc("player_key"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("game_id", F.col("rank").cast("int"), "player_key", "leagues"))


# Starting lineup slots; W/R/T is the flex slot.
LINEUP_SLOTS = ("QB", "WR", "WR", "RB", "RB", "TE", "W/R/T", "K", "DEF")

LINEUP_SCHEMA = T.StructType([
    T.StructField("league_key", T.StringType()), T.StructField("team_key", T.StringType()),
    T.StructField("week", T.IntegerType()), T.StructField("optimal_points", T.DoubleType()),
    T.StructField("starter_points", T.DoubleType()),
])


def best_lineup_total(players: list[tuple[float, set[str]]], slots: tuple[str, ...] = LINEUP_SLOTS) -> float:
    """Greatest total points over assignments of players to distinct slots they are eligible for.

    Dynamic programming over players; the state is the number of slots used of each kind, held
    as one NumPy array (a few hundred cells for a standard lineup), and each player updates it
    with one shifted maximum per slot kind it may fill.
    """
    kinds = sorted(set(slots))
    counts = [slots.count(k) for k in kinds]
    best = np.full([c + 1 for c in counts], -np.inf)
    best[(0,) * len(kinds)] = 0.0
    for points, eligible in players:
        new = best.copy()
        for axis, kind in enumerate(kinds):
            if kind not in eligible:
                continue
            src = [slice(None)] * len(kinds)
            dst = [slice(None)] * len(kinds)
            src[axis] = slice(0, counts[axis])
            dst[axis] = slice(1, counts[axis] + 1)
            np.maximum(new[tuple(dst)], best[tuple(src)] + points, out=new[tuple(dst)])
        best = new
    return float(best.max())


def _lineup_week(pdf: pd.DataFrame) -> pd.DataFrame:
    """Best and started points of every team in one league-week."""
    out = []
    for team, g in pdf.groupby("manager_key", sort=False):
        candidates = [(float(p), set(e)) for p, e, pos in zip(g["points"], g["eligible_pos"], g["pos"])
                      if pos != "IR" and p > 0]
        starters = float(g.loc[~g["pos"].isin(["BN", "IR"]), "points"].sum())
        out.append((g["league_key"].iat[0], team, int(g["week"].iat[0]), best_lineup_total(candidates), starters))
    return pd.DataFrame(out, columns=["league_key", "team_key", "week", "optimal_points", "starter_points"])


def optimal_lineup_points(rosters: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Best possible lineup score per team-week versus the points its starters scored.

    Each group is one league-week (its teams' rosters, a few hundred rows), and each team is
    solved exactly by the array dynamic program.
    """
    r = _with_points(rosters.select("league_key", "manager_key", "week", "player_key", "pos", "eligible_pos"),
                     player_stats)
    r = r.repartition(python_parallelism(r.sparkSession), "league_key", "week")
    return r.groupBy("league_key", "week").applyInPandas(_lineup_week, schema=LINEUP_SCHEMA)
