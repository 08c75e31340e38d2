"""A ranking of players for a coming season's draft, from what they scored in earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C

# How much a season counts less than the player's next one, and how many seasons of an average player of
# the same position a player's own seasons are blended with.
FADE = 0.8
PRIOR_SEASONS = 0.5


def season_averages(player_stats: DataFrame) -> DataFrame:
    """A player's season points, averaged over the leagues with stats of the player."""
    totals = player_stats.groupBy("league_key", "player_key").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    return totals.groupBy("player_key").agg(F.avg("points").alias("average"))


def draft_board(player_stats: DataFrame, rosters: DataFrame, draft_results: DataFrame) -> DataFrame:
    """The forecast season average of every drafted player and its rank in the position, for each season but the first.

    A season is known by the game id in a player key, and the rest of the key names the same player in every
    season. The forecast blends the player's earlier seasons with the earlier average of the position, so
    newcomers get the latter. Nothing of the season itself is used but who was drafted and which positions they may fill.
    """
    season, player = C.game_id_of_player("player_key").try_cast("long"), F.substring_index("player_key", ".p.", -1)
    positions = rosters.groupBy("player_key").agg(F.min(F.get("eligible_pos", F.lit(0))).alias("position"))
    past = season_averages(player_stats).join(positions, "player_key", "left").select(
        season.alias("past_season"), player.alias("player"), "position", "average")
    drafted = draft_results.where("player_key IS NOT NULL").select("player_key").distinct().join(positions, "player_key", "left").select(
        "player_key", season.alias("season"), player.alias("player"), "position")

    # One row per season, then one per season and position: what an average player scored before.
    per_season = past.groupBy(F.col("past_season").alias("season")).agg(F.sum("average").alias("total"), F.count("average").alias("players"))
    before = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    seasons = drafted.select("season").distinct().join(per_season, "season", "full").select(
        "season", F.row_number().over(Window.orderBy("season")).alias("nth"), (F.sum("total").over(before) / F.sum("players").over(before)).alias("usual"))
    by_position = past.groupBy("past_season", "position").agg(F.sum("average").alias("total"), F.count("average").alias("players"))
    usual = (drafted.select("season", "position").distinct().join(by_position, "position").where("past_season < season")
             .groupBy("season", "position").agg((F.sum("total") / F.sum("players")).alias("usual_of_position")))

    own = past.select("player", F.struct("past_season", "average").alias("past"))
    rows = drafted.join(own, "player", "left").groupBy(*drafted.columns).agg(
        F.sort_array(F.collect_list(F.when(F.col("past.past_season") < F.col("season"), F.col("past"))), asc=False).alias("past"))
    rows = rows.join(seasons.where("nth > 1"), "season").join(usual, ["season", "position"], "left")
    weights = F.transform("past", lambda p, i: F.pow(F.lit(FADE), i))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    scored = total(F.zip_with("past", weights, lambda p, w: p["average"] * w))
    expected = F.coalesce("usual_of_position", "usual", F.lit(0.0))
    rows = rows.withColumn("forecast", (scored + PRIOR_SEASONS * expected) / (total(weights) + PRIOR_SEASONS))
    rank = F.rank().over(Window.partitionBy("season", "position").orderBy(F.desc("forecast")))
    return rows.select(C.game_id_of_player("player_key").alias("season"), "player_key", "position", "forecast", rank.alias("position_rank"))
