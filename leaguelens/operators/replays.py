"""Matchups decided again: by the starters' latest stats, or under other scoring rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C

MATCHUP = ["league_key", "week", "matchup_pos"]


def starters(rosters: DataFrame) -> DataFrame:
    """`league_key, team_key, week, player_key` of every player in a starting slot."""
    return rosters.where(~C.is_bench("pos")).select("league_key", F.col("manager_key").alias("team_key"), "week", "player_key")


def by_matchup(scores: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """Matchups with the row of `team_weeks` that belongs to each side, as structs `side_1` and `side_2`.

    Both sides meet the team rows in one join. A side also has its `team_key` and actual points `act`.
    """
    side = lambda n: F.struct(F.lit(n).alias("n"), F.col(f"team_{n}_key").alias("team_key"), F.col(f"team_{n}_act").alias("act"))
    sides = scores.select(*MATCHUP, F.inline(F.array(side(1), side(2))))
    values = [c for c in team_weeks.columns if c not in ("league_key", "week")]
    sides = sides.join(team_weeks, ["league_key", "week", "team_key"], "left").withColumn("side", F.struct(*values, "act"))
    return sides.groupBy(*MATCHUP).agg(*[F.max(F.when(F.col("n") == n, F.col("side"))).alias(f"side_{n}") for n in (1, 2)])


def _lead(first: Column, second: Column) -> Column:
    """1, 0 or -1: which value is greater when both are rounded to two decimals."""
    return F.signum(F.round(first, 2) - F.round(second, 2))


def restated_matchups(scores: DataFrame, rosters: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Every matchup with both sides' points summed from their starters' latest stats, and what that changes."""
    points = player_stats.select("league_key", "player_key", "week", "points", F.lit(True).alias("known"))
    totals = starters(rosters).join(points, ["league_key", "player_key", "week"], "left").groupBy("league_key", "team_key", "week").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("restated"), F.bool_and(F.coalesce("known", F.lit(False))).alias("complete"))
    m = by_matchup(scores, totals)
    complete = F.coalesce(F.col("side_1.complete") & F.col("side_2.complete"), F.lit(False))
    moved = lambda n: _lead(F.col(f"side_{n}.restated"), F.col(f"side_{n}.act")) != 0
    status = (F.when(~complete, "incomplete")
              .when(_lead(F.col("side_1.restated"), F.col("side_2.restated")) != _lead(F.col("side_1.act"), F.col("side_2.act")), "result_changed")
              .when(moved(1) | moved(2), "points_changed").otherwise("same"))
    return m.select(*MATCHUP, *[F.coalesce(f"side_{n}.restated", F.lit(0.0)).alias(f"restated_{n}") for n in (1, 2)], status.alias("status"))


def extra_points(player_stats: DataFrame, stat_categories: DataFrame, per_unit: dict[str, float]) -> DataFrame:
    """What each player-week would score more under changed rules: `per_unit` points for each unit of
    a named stat. A league's rules fit in one small map, so stats need not be exploded.

    Other columns than `stats` pass through."""
    rule = F.create_map(*[F.lit(x) for item in per_unit.items() for x in item])
    rules = stat_categories.where(F.col("name").isin(list(per_unit))).groupBy("league_key", "stat_id").agg(
        F.first(rule[F.col("name")]).cast("double").alias("rule")).groupBy("league_key").agg(
        F.map_from_entries(F.collect_list(F.struct("stat_id", "rule"))).alias("rules"))
    add = lambda total, s: total + F.coalesce(s["value"] * F.try_element_at("rules", s["stat_id"]), F.lit(0.0))
    return player_stats.join(rules, "league_key").withColumn("extra", F.aggregate("stats", F.lit(0.0), add)).drop("stats", "rules")


def what_if_scoring(scores: DataFrame, rosters: DataFrame, player_stats: DataFrame, stat_categories: DataFrame,
                    per_unit: dict[str, float]) -> DataFrame:
    """Each team's regular-season record, points and rank if starters had scored by changed rules."""
    return rescored_ranks(scores, rosters, extra_points(player_stats, stat_categories, per_unit))


def rescored_ranks(scores: DataFrame, rosters: DataFrame, extra: DataFrame) -> DataFrame:
    """Each team's record, points and rank with the `extra` points of its starters' player-weeks."""
    extra = starters(rosters).join(extra.select("league_key", "player_key", "week", "extra"), ["league_key", "player_key", "week"]).groupBy(
        "league_key", "team_key", "week").agg(F.sum("extra").alias("extra"))
    m = by_matchup(scores.where(~F.col("is_playoffs")), extra)
    new = lambda n: F.col(f"side_{n}.act") + F.coalesce(f"side_{n}.extra", F.lit(0.0))
    result = lambda a, b: F.struct(F.col(f"side_{a}.team_key").alias("team_key"), new(a).alias("new"), _lead(new(a), new(b)).alias("new_lead"),
                                   F.col(f"side_{a}.act").alias("old"), _lead(F.col(f"side_{a}.act"), F.col(f"side_{b}.act")).alias("old_lead"))
    games = m.select("league_key", F.inline(F.array(result(1, 2), result(2, 1))))
    count = lambda lead, name: F.count(F.when(F.col("new_lead") == lead, 1)).alias(name)
    teams = games.groupBy("league_key", "team_key").agg(
        count(1, "wins"), count(-1, "losses"), count(0, "ties"), F.sum("new").alias("points_for"),
        F.sum("new_lead").alias("new_margin"), F.sum("old_lead").alias("old_margin"), F.sum("old").alias("old_points"),
        F.count("*").alias("games"))
    # Wins less losses, plus games, is twice the wins when a tie is half a win.
    rank = lambda margin, points: F.rank().over(Window.partitionBy("league_key").orderBy(
        F.desc(F.col(margin) + F.col("games")), F.desc(F.round(points, 2)))).cast("int")
    return teams.select("league_key", "team_key", "wins", "losses", "ties", "points_for",
                        rank("new_margin", "points_for").alias("new_rank"), rank("old_margin", "old_points").alias("old_rank"))
