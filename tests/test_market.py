"""Waiver advice against swaps by last week's points, and rules of trades and values on made-up rows."""

import pytest
from pyspark.sql import functions as F

from leaguelens.operators import market
from leaguelens.operators.players import player_positions
from leaguelens.sources.tables import pull_table


@pytest.fixture(scope="module")
def season(spark, data_root):
    rosters = pull_table(spark, data_root, "rosters", ["manager_key", "eligible_pos"])
    return rosters, pull_table(spark, data_root, "player_stats", ["points", "stats"])


def points_gained(swaps, stats):
    """Points of the added players from the swap's week on, less those of the dropped ones."""
    moved = swaps.select("league_key", F.col("week").alias("since"), F.inline(F.array(
        F.struct(F.col("add_key").alias("player_key"), F.lit(1).alias("sign")), F.struct(F.col("drop_key").alias("player_key"), F.lit(-1).alias("sign")))))
    return moved.join(stats, ["league_key", "player_key"]).where("week >= since").agg(F.sum(F.col("points") * F.col("sign"))).first()[0]


def test_waiver_advice_beats_last_week(season, monkeypatch):
    rosters, stats = season
    advised = points_gained(market.waiver_advice(rosters, stats), stats)

    def last_week(positions, player_stats, first_week):
        rows = player_stats.where(F.col("week") >= first_week - 1).select("league_key", "player_key", (F.col("week") + 1).alias("week"), F.col("points").alias("expected"))
        return rows.join(positions, ["league_key", "player_key"])

    monkeypatch.setattr(market, "expected_points", last_week)
    assert advised > max(0.0, points_gained(market.waiver_advice(rosters, stats), stats))


def test_waiver_swaps_are_possible(season):
    rosters, stats = season
    swaps = market.waiver_advice(rosters, stats)
    before = rosters.select("league_key", (F.col("week") + 1).alias("week"), F.col("player_key"), F.col("manager_key").alias("owner"))
    position = player_positions(rosters)
    added = swaps.join(before.withColumnRenamed("player_key", "add_key"), ["league_key", "week", "add_key"])
    dropped = swaps.join(before.withColumnRenamed("player_key", "drop_key"), ["league_key", "week", "drop_key"]).where("owner = team_key")
    same = (swaps.join(position.toDF("league_key", "add_key", "a"), ["league_key", "add_key"])
            .join(position.toDF("league_key", "drop_key", "b"), ["league_key", "drop_key"]).where("a = b"))
    assert added.isEmpty() and dropped.count() == same.count() == swaps.count() > 200
    assert swaps.count() == swaps.select("league_key", "team_key", "week").distinct().count()


def test_waiver_advice_knows_earlier_weeks_only(season):
    rosters, stats = season
    changed = stats.withColumn("points", F.when(F.col("week") >= 9, 999.0).otherwise(F.col("points")))
    week = lambda s: sorted(map(tuple, market.waiver_advice(rosters, s).where("week = 9").select("team_key", "add_key", "drop_key").collect()))
    assert week(changed) == week(stats) != []


def test_one_way_moves_are_no_trade(spark):
    # Made-up moves: a and b change places in week 2, and c only moves to another team.
    rosters = spark.createDataFrame([("l", p, w, t) for p, w, t in [
        ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "y"), ("b", 2, "x"), ("c", 1, "x"), ("c", 2, "z")]],
        "league_key string, player_key string, week int, manager_key string")
    stats = spark.createDataFrame([("l", "a", 1, 50.0), ("l", "a", 2, 3.5), ("l", "a", 4, 1.0)], "league_key string, player_key string, week int, points double")
    got = {r.team_key: (r.partner_key, r.players_in, r.players_out, r.points_in, r.points_out, r.gain) for r in market.trade_outcomes(rosters, stats).collect()}
    assert got == {"y": ("x", 1, 1, 4.5, 0.0, 4.5), "x": ("y", 1, 1, 0.0, 4.5, -4.5)}
