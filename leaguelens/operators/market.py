"""What players are worth to a league's teams: against a replacement, in trades, and as free pick-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C
from leaguelens.operators.players import player_positions
from leaguelens.operators.rosters import trade_detection

# How much a week counts less than the next one, and how many weeks of an average player of the same
# position a player's own record is blended with.
FADE = 0.95
PRIOR_WEEKS = 3.0


def value_over_replacement(rosters: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Season points of each player above the best one of the position whom no team needs to start.

    A league starts as many players of a position as its lineups hold in an average week, rounded up.
    The next one in the order of season points sets the position's level (0.0 if there is none).
    """
    positions = player_positions(rosters)
    weeks = rosters.groupBy("league_key").agg(F.countDistinct("week").alias("weeks"))
    started = (rosters.where(~C.is_bench("pos")).join(positions, ["league_key", "player_key"])
               .groupBy("league_key", "position").agg(F.count(F.lit(1)).alias("rows")))
    needed = started.join(weeks, "league_key").select("league_key", "position", F.ceil(F.col("rows") / F.col("weeks")).alias("needed"))
    totals = player_stats.groupBy("league_key", "player_key").agg(F.round(F.coalesce(F.sum("points"), F.lit(0.0)), 2).alias("season_points"))
    players = totals.join(positions, ["league_key", "player_key"]).join(needed, ["league_key", "position"], "left")
    position = Window.partitionBy("league_key", "position")
    players = players.withColumn("place", F.row_number().over(position.orderBy(F.desc("season_points"))))
    replacement = F.max(F.when(F.col("place") == F.coalesce("needed", F.lit(0)) + 1, F.col("season_points"))).over(position)
    players = players.withColumn("value", F.round(F.col("season_points") - F.coalesce(replacement, F.lit(0.0)), 2))
    rank = F.rank().over(Window.partitionBy("league_key").orderBy(F.desc("value")))
    return players.select("league_key", "player_key", "position", "season_points", "value", rank.alias("value_rank"))


def trade_outcomes(rosters: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Both sides of every trade, with the points that the exchanged players scored from that week on.

    A trade is a week in which players moved both ways between two teams. Points count wherever a
    player goes next; one without stats adds none.
    """
    moves = trade_detection(rosters)
    later = player_stats.select("league_key", "player_key", F.col("week").alias("played"), "points")
    scored = moves.join(later, ["league_key", "player_key"], "left").groupBy(*moves.columns).agg(
        F.coalesce(F.sum(F.when(F.col("played") >= F.col("week"), F.col("points"))), F.lit(0.0)).alias("points"))
    side = lambda team, partner, got: F.struct(F.col(team).alias("team_key"), F.col(partner).alias("partner_key"), F.lit(got).alias("got"))
    sides = scored.select("league_key", "week", "points", F.inline(F.array(side("to_team", "from_team", True), side("from_team", "to_team", False))))
    total = lambda got: F.round(F.coalesce(F.sum(F.when(F.col("got") == got, F.col("points"))), F.lit(0.0)), 2)
    return (sides.groupBy("league_key", "week", "team_key", "partner_key")
            .agg(F.count_if("got").alias("players_in"), F.count_if(~F.col("got")).alias("players_out"),
                 total(True).alias("points_in"), total(False).alias("points_out"))
            .where("players_in > 0 AND players_out > 0")
            .withColumn("gain", F.round(F.col("points_in") - F.col("points_out"), 2)))


def expected_points(positions: DataFrame, player_stats: DataFrame, first_week: int) -> DataFrame:
    """Expected weekly points of every player with a position, for each week from `first_week` to the league's
    last plus one, from the weeks before it.

    A player's average, recent weeks counting more, is blended with that of the league's players of the position.
    Weeks without any stat, such as byes, do not count.
    """
    keys = ["league_key", "player_key"]
    last = player_stats.groupBy("league_key").agg(F.max("week").alias("last_week"))
    played = F.struct("week", "points")
    seasons = player_stats.groupBy(*keys).agg(F.collect_list(F.when(F.size("stats") > 0, played)).alias("played"))
    weeks = F.explode(F.sequence(F.lit(first_week), F.greatest(F.col("last_week") + 1, F.lit(first_week)))).alias("week")
    rows = seasons.join(positions, keys).join(last, "league_key").select(*keys, "position", "played", weeks)
    known = F.filter("played", lambda p: p["week"] < F.col("week"))
    weight = lambda p: F.pow(F.lit(FADE), F.col("week") - p["week"])
    total = lambda of: F.aggregate(known, F.lit(0.0), lambda s, p: s + of(p))
    rows = rows.select(*keys, "position", "week", total(lambda p: weight(p) * F.coalesce(p["points"], F.lit(0.0))).alias("scored"), total(weight).alias("weeks"))
    usual = rows.groupBy("league_key", "position", "week").agg((F.sum("scored") / F.nullif(F.sum("weeks"), F.lit(0.0))).alias("usual"))
    expected = (F.col("scored") + PRIOR_WEEKS * F.coalesce("usual", F.lit(0.0))) / (F.col("weeks") + PRIOR_WEEKS)
    return rows.join(usual, ["league_key", "position", "week"]).select(*keys, "position", "week", expected.alias("expected"))


def waiver_advice(rosters: DataFrame, player_stats: DataFrame, first_week: int = 6) -> DataFrame:
    """For every team and week, the swap of a free player for one of its own that should gain most.

    Both play the same position. Free are the league's players whom no team had the week before. The
    best free player and each team's weakest one are found per position, so players are never paired.
    """
    had = rosters.select("league_key", "player_key", (F.col("week") + 1).alias("week"), F.col("manager_key").alias("team_key")).distinct()
    players = expected_points(player_positions(rosters), player_stats, first_week).join(had, ["league_key", "player_key", "week"], "left")
    position = ["league_key", "week", "position"]
    free = players.where("team_key IS NULL").groupBy(*position).agg(F.max(F.struct("expected", "player_key")).alias("add"))
    weakest = players.where("team_key IS NOT NULL").groupBy(*position, "team_key").agg(F.min(F.struct("expected", "player_key")).alias("drop"))
    gain = F.col("add.expected") - F.col("drop.expected")
    swaps = weakest.join(free, position).groupBy("league_key", "team_key", "week").agg(
        F.max(F.struct(gain.alias("gain"), F.col("add.player_key").alias("add_key"), F.col("drop.player_key").alias("drop_key"))).alias("best"))
    playing = rosters.select("league_key", F.col("manager_key").alias("team_key"), "week").distinct()
    return (swaps.join(playing, ["league_key", "team_key", "week"], "left_semi")
            .select("league_key", "team_key", "week", "best.add_key", "best.drop_key", "best.gain"))
