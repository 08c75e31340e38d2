"""Lineup advice: the solver against all assignments, and the advice against last week's points."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from leaguelens.operators import lineups
from leaguelens.sources.tables import pull_table


def test_best_lineup_equals_all_assignments():
    rng = random.Random(4)
    slots = ("QB", "WR", "WR", "W/R/T")
    for _ in range(200):
        players = [(rng.choice([0.5, 1.0, 2.0, 3.5, 7.0]), set(rng.sample(["QB", "WR", "W/R/T", "K"], rng.randint(0, 3)))) for _ in range(rng.randint(0, 6))]
        chosen = lineups.best_lineup(players, slots)
        total = sum(p for (p, _), slot in zip(players, chosen) if slot)
        seats = list(range(len(players))) + [None] * len(slots)
        want = max(sum(players[i][0] for i, slot in zip(order, slots) if i is not None and slot in players[i][1]) for order in set(permutations(seats, len(slots))))
        assert total == want and all(slot is None or slot in e for (_, e), slot in zip(players, chosen))
        assert all(chosen.count(s) <= slots.count(s) for s in slots)


@pytest.fixture(scope="module")
def season(spark, data_root):
    rosters = pull_table(spark, data_root, "rosters", ["manager_key", "pos", "eligible_pos", "bye_week"])
    return rosters, pull_table(spark, data_root, "player_stats", ["points", "stats"])


def test_advice_beats_last_week(spark, season):
    rosters, stats = season
    points = stats.select("league_key", "player_key", "week", "points")
    scored = lambda rows: rows.join(points, ["league_key", "player_key", "week"], "left").agg(F.sum("points")).first()[0]
    advice = lineups.lineup_advice(rosters, stats)
    last = rosters.where("week >= 10 and pos <> 'IR'").join(points.withColumn("week", F.col("week") + 1), ["league_key", "player_key", "week"], "left")
    last = last.select("league_key", "week", "manager_key", "player_key", "eligible_pos", F.coalesce("points", F.lit(0.0)).alias("forecast"))
    repeated = last.groupBy("league_key", "week").applyInPandas(lineups._advise, schema=lineups.ADVICE)
    assert scored(advice) > 1.03 * scored(repeated)
    assert advice.groupBy("league_key", "week", "player_key").count().where("count > 1").isEmpty()


def test_advice_uses_earlier_weeks_only(season):
    rosters, stats = season
    known = stats.withColumn("points", F.when(F.col("week") >= 12, 999.0).otherwise(F.col("points")))
    week = lambda s: sorted(map(tuple, lineups.lineup_advice(rosters.where("week <= 12"), s).where("week = 12").select("team_key", "slot", "player_key").collect()))
    assert week(known) == week(stats) != []
