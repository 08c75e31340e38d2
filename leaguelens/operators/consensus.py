"""What the pulls of all leagues say together about a player: official stats, and the team of each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def official_player_stats(player_stats: DataFrame) -> DataFrame:
    """One current value per player, week and stat, and how many leagues hold another one.

    Takes all pulls of all leagues. A player's raw stats are the same everywhere, so the newest pulled value
    holds (ties: the greater league key, then the later entry of the list). Leagues are counted per
    distinct value before the values of a stat meet, so a player that every league has stays a small group.
    """
    stat = ["player_key", "week", "stat_id"]
    entries = player_stats.select("player_key", "week", "league_key", "pulled_at", F.posexplode("stats").alias("entry", "s"))
    entries = entries.select("player_key", "week", "s.stat_id", "league_key", "pulled_at", "entry", "s.value").where("value IS NOT NULL")
    own = entries.groupBy(*stat, "league_key").agg(F.max(F.struct("pulled_at", "entry", "value")).alias("own"))
    held = own.groupBy(*stat, F.col("own.value").alias("value")).agg(
        F.count(F.lit(1)).alias("holders"), F.max(F.struct("own.pulled_at", "league_key", "own.entry")).alias("newest"))
    totals = held.groupBy(*stat).agg(F.max(F.struct("newest", "value", "holders")).alias("current"), F.sum("holders").alias("leagues"))
    return totals.select(*stat, "current.value", "leagues", (F.col("leagues") - F.col("current.holders")).alias("outdated_leagues"))


def player_week_teams(rosters: DataFrame) -> DataFrame:
    """The professional team of each player in each week, from the pull made soonest after that week.

    Takes all pulls of all leagues. A pull names the team a player had when it was made, also for past weeks;
    its last week tells when that was. Pulls are reduced to the first one per player and last week,
    so the window that looks ahead holds at most one row per week of a season.
    """
    seen = rosters.groupBy("league_key", "pulled_at", "player_key").agg(
        F.max(F.struct("week", "team_name")).alias("newest"), F.collect_set("week").alias("weeks"))
    seen = seen.withColumn("as_of_week", F.max("newest.week").over(Window.partitionBy("league_key", "pulled_at")))
    source = F.struct("pulled_at", "league_key", "newest.team_name", "as_of_week")
    rostered = F.transform("weeks", lambda w: F.struct(w.alias("week"), F.lit(True).alias("rostered"), F.when(w == F.col("as_of_week"), source).alias("source")))
    pulled = F.array(F.struct(F.col("as_of_week").alias("week"), F.lit(False).alias("rostered"), source.alias("source")))
    weeks = (seen.select("player_key", F.inline(F.concat(rostered, pulled))).groupBy("player_key", "week")
             .agg(F.bool_or("rostered").alias("rostered"), F.min("source").alias("source")))
    ahead = Window.partitionBy("player_key").orderBy("week").rowsBetween(0, Window.unboundedFollowing)
    return (weeks.withColumn("source", F.first("source", ignorenulls=True).over(ahead)).where("rostered")
            .select("player_key", "week", "source.team_name", "source.as_of_week"))
