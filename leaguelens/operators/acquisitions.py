"""Where a team's points came from: players it drafted, traded for or picked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C
from leaguelens.operators.players import picks


def sourced_weeks(rosters: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Each roster row with the `source` of the stint it belongs to.

    A stint begins where the player was not on the same team the week before. It is a trade if another
    team had the player then, a draft pick if it begins in the league's first week on the team
    that picked the player, and otherwise a pickup. The windows hold one player's season.
    """
    slots = rosters.select("league_key", "player_key", "week", F.col("manager_key").alias("team_key"), "pos")
    first = slots.groupBy("league_key").agg(F.min("week").alias("first_week"))
    drafted = picks(draft_results).select("league_key", "player_key", "team_key").distinct().withColumn("drafted", F.lit(True))
    slots = slots.join(first, "league_key").join(drafted, ["league_key", "player_key", "team_key"], "left")
    season = Window.partitionBy("league_key", "player_key").orderBy("week")
    followed = F.lag("week").over(season) == F.col("week") - 1
    slots = slots.withColumn("last_team", F.when(followed, F.lag("team_key").over(season)))
    start = (F.when(F.col("last_team") == F.col("team_key"), None).when(F.col("last_team").isNotNull(), "trade")
             .when(F.col("drafted") & (F.col("week") == F.col("first_week")), "draft").otherwise("pickup"))
    return slots.select("league_key", "team_key", "player_key", "week", "pos",
                        F.last(start, ignorenulls=True).over(season).alias("source"))


def acquisition_points(rosters: DataFrame, player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Players, starts, points and share of the team's points by source. Only weeks in a starting slot score."""
    weeks = sourced_weeks(rosters, draft_results).join(
        player_stats.select("league_key", "player_key", "week", "points"), ["league_key", "player_key", "week"], "left")
    started = ~C.is_bench("pos")
    out = weeks.groupBy("league_key", "team_key", "source").agg(
        F.countDistinct("player_key").alias("players"), F.count(F.when(started, 1)).alias("starts"),
        F.coalesce(F.sum(F.when(started, F.col("points"))), F.lit(0.0)).alias("points"))
    total = F.sum("points").over(Window.partitionBy("league_key", "team_key"))
    return out.withColumn("share", F.when(total != 0, F.col("points") / total))
