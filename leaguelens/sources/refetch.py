"""What an interrupted or rate-limited pull still has to fetch.

The requests that a league should have follow from the responses at hand: its weeks, the teams in its
teams responses and the players on its rosters. Those with a usable response, however old, are
taken away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.session import stored
from leaguelens.sources.payloads import classify_payloads, good_responses, scan_matchups

# The provider answers for at most so many players at once.
PLAYERS_PER_REQUEST = 24
ONCE_PER_LEAGUE = ("teams", "standings", "settings", "draftresults")
# Of rosters and players responses, only the player keys are read.
ROSTER_KEYS = "team struct<roster struct<players struct<player array<struct<player_key string>>>>>"
PLAYER_KEYS = "league struct<players struct<player array<struct<player_key string>>>>"
PLAN = "league_key string, resource string, week int, team_key string, batch int, player_keys array<string>"


def missing_players(good_rosters: DataFrame, good_players: DataFrame, weeks: DataFrame, size: int = PLAYERS_PER_REQUEST) -> DataFrame:
    """Rostered players without stats in a week, in batches by key: `league_key, week, batch, player_keys`.

    The windows hold the players of one league and week.
    """
    rostered = good_rosters.select("league_key", F.explode("x.team.roster.players.player.player_key").alias("player_key"))
    answered = good_players.select("league_key", "week", F.explode("x.league.players.player.player_key").alias("player_key"))
    wanted = rostered.where(F.col("player_key").isNotNull()).distinct().join(weeks, "league_key")
    place = F.row_number().over(Window.partitionBy("league_key", "week").orderBy("player_key")) - 1
    lacking = wanted.join(answered, ["league_key", "week", "player_key"], "left_anti").withColumn("batch", F.floor(place / size).cast("int"))
    return lacking.groupBy("league_key", "week", "batch").agg(F.sort_array(F.collect_list("player_key")).alias("player_keys"))


def refetch_plan(payloads: DataFrame) -> DataFrame:
    """One row per request without a usable response; columns that do not apply are NULL.

    A scoreboard is usable only if it has matchups and none lacks a value.
    """
    known = payloads.where(F.col("league_key").isNotNull())
    leagues = known.groupBy("league_key").agg(F.max("week").alias("last_week"))
    weeks = leagues.where("last_week >= 1").select("league_key", F.explode(F.sequence(F.lit(1), "last_week")).alias("week"))
    good = lambda resource, schema=None: good_responses(known, resource, latest=False, schema=schema).where("_good")
    # Rosters are used for their requests and for their players, so they are parsed once and kept.
    teams, rosters = good("teams"), stored(good("roster", ROSTER_KEYS).select("league_key", "week", "team_key", "x"), "good-rosters")

    others = classify_payloads(known.where(F.col("resource").isin(*ONCE_PER_LEAGUE[1:]))).where("status = 'ok'")
    done = others.select("league_key", "resource").unionByName(teams.select("league_key", "resource"))
    once = leagues.select("league_key", F.explode(F.array(*map(F.lit, ONCE_PER_LEAGUE))).alias("resource")).join(
        done, ["league_key", "resource"], "left_anti")
    boards = scan_matchups(known, latest=False).groupBy("league_key", "week", "payload_id").agg(F.bool_and("complete").alias("usable"))
    scoreboards = weeks.join(boards.where("usable"), ["league_key", "week"], "left_anti").withColumn("resource", F.lit("scoreboard"))
    members = teams.select("league_key", F.explode("x.league.teams.team.team_key").alias("team_key")).where("team_key is not null").distinct()
    slots = members.join(weeks, "league_key").join(
        rosters.select("league_key", "week", "team_key"), ["league_key", "week", "team_key"], "left_anti").withColumn("resource", F.lit("roster"))
    players = missing_players(rosters, good("players", PLAYER_KEYS), weeks).withColumn("resource", F.lit("players"))
    plan = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [players, slots, scoreboards, once])
    return plan.select([F.col(f.name).cast(f.dataType) for f in known.sparkSession.createDataFrame([], PLAN).schema])
