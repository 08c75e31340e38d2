"""Weekly lineup advice: what each player should score, and the best lineup by that."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.udf import python_parallelism, ship_by_value
from leaguelens.operators.rosters import LINEUP_SLOTS

ship_by_value(__name__)

# How much each week counts less than the next one, and how many weeks of an average player of the same
# position a player's own record is blended with.
FADE = 0.95
PRIOR_WEEKS = 4.0
ADVICE = "league_key string, team_key string, week int, slot string, player_key string, forecast double"


def weekly_forecasts(rosters: DataFrame, player_stats: DataFrame, first_week: int = 1) -> DataFrame:
    """Roster rows with the points expected of the player, from weeks before theirs.

    The forecast is the player's average over the weeks played so far, recent ones counting more, blended
    with the average of the league's players of the same position. Byes and weeks without any
    stat do not count as played. One window holds a player's season, the other one position's weeks.
    """
    keys = ["league_key", "player_key", "week"]
    played = player_stats.where(F.size("stats") > 0).select(*keys, F.col("points").alias("played"))
    rows = rosters.withColumn("position", F.get("eligible_pos", F.lit(0))).withColumn("rostered", F.lit(True)).join(played, keys, "full")
    earlier = lambda *by: Window.partitionBy("league_key", *by).orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    weight = F.when(F.col("played").isNotNull(), F.pow(F.lit(1 / FADE), "week"))  # scaled back to the current week below
    own = earlier("player_key")
    rows = rows.withColumn("scored", F.coalesce(F.sum(F.col("played") * weight).over(own), F.lit(0.0)) * F.pow(F.lit(FADE), "week")).withColumn(
        "weeks", F.coalesce(F.sum(weight).over(own), F.lit(0.0)) * F.pow(F.lit(FADE), "week")).where("rostered")
    totals = rows.groupBy("league_key", "position", "week").agg(F.sum("played").alias("s"), F.count("played").alias("n"))
    usual = totals.select("league_key", "position", "week", (F.sum("s").over(earlier("position")) / F.sum("n").over(earlier("position"))).alias("usual"))
    rows = rows.where(F.col("week") >= first_week).join(usual, ["league_key", "position", "week"], "left")
    forecast = (F.col("scored") + PRIOR_WEEKS * F.coalesce("usual", F.lit(0.0))) / (F.col("weeks") + PRIOR_WEEKS)
    return rows.withColumn("forecast", forecast).drop("played", "scored", "weeks", "usual", "rostered", "position")


def best_lineup(players: list[tuple[float, set[str]]], slots: tuple[str, ...] = LINEUP_SLOTS) -> list[str | None]:
    """The slot of each player (None: bench) in the lineup of greatest total points.

    `best` holds the greatest total for each number of used slots of every kind. The totals after each
    player are kept, so the choices can be read back from the last one.
    """
    kinds = sorted(set(slots))
    best = np.full([slots.count(k) + 1 for k in kinds], -np.inf)
    best[(0,) * len(kinds)] = 0.0
    after = [best]
    for points, eligible in players:
        new = best.copy()
        for axis, kind in enumerate(kinds):
            if kind in eligible:
                lower, upper = ([slice(None)] * len(kinds) for _ in range(2))
                lower[axis], upper[axis] = slice(None, -1), slice(1, None)
                np.maximum(new[tuple(upper)], best[tuple(lower)] + points, out=new[tuple(upper)])
        best = new
        after.append(best)
    at, chosen = list(np.unravel_index(best.argmax(), best.shape)), [None] * len(players)
    for i in range(len(players) - 1, -1, -1):
        total = after[i + 1][tuple(at)]
        if after[i][tuple(at)] == total:
            continue
        for axis, kind in enumerate(kinds):
            if kind in players[i][1] and at[axis]:
                at[axis] -= 1
                if after[i][tuple(at)] + players[i][0] == total:
                    chosen[i] = kind
                    break
                at[axis] += 1
    return chosen


def _advise(pdf: pd.DataFrame) -> pd.DataFrame:
    """Lineups of all teams in one league-week. Even a player with a poor forecast is better than an empty slot."""
    out = []
    for _, team in pdf.groupby("manager_key", sort=False):
        team = team.sort_values("player_key")
        players = [(max(float(f), 0.0) + 1e-3, set(e)) for f, e in zip(team["forecast"], team["eligible_pos"])]
        team = team.assign(slot=best_lineup(players))
        out.append(team[team["slot"].notna()])
    found = pd.concat(out).rename(columns={"manager_key": "team_key"})
    return found[["league_key", "team_key", "week", "slot", "player_key", "forecast"]]


def lineup_advice(rosters: DataFrame, player_stats: DataFrame, first_week: int = 10) -> DataFrame:
    """One row per filled slot of each team's advised lineup, from `first_week` on.

    Players on injured reserve or with a bye stay out. A group is one league-week, a few hundred rows.
    """
    rows = weekly_forecasts(rosters, player_stats, first_week).where((F.col("pos") != "IR") & ~F.col("bye_week"))
    rows = rows.select("league_key", "week", "manager_key", "player_key", "eligible_pos", "forecast")
    rows = rows.repartition(python_parallelism(rows.sparkSession), "league_key", "week")
    return rows.groupBy("league_key", "week").applyInPandas(_advise, schema=ADVICE)
