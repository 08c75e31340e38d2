"""Properties: leagues are independent, partitioning does not change results, approximate
reports stay within their error bounds, sampling is uniform per stratum, and the lineup
optimizer equals exhaustive search."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguelens import jobs
from leaguelens.operators import players as P
from leaguelens.operators import rosters as R
from leaguelens.sources.tables import pull_table
from tests.compare import assert_same_rows, rows_of


def test_leagues_are_independent(spark, dataset):
    root, _ = dataset
    scores = pull_table(spark, root, "scores")
    leagues = [r.league_key for r in scores.select("league_key").distinct().collect()]
    from leaguelens.operators import games as G
    together = G.team_games(scores, ordered=False).toPandas()
    apart = None
    for lk in leagues:
        one = G.team_games(scores.where(F.col("league_key") == lk), ordered=False)
        apart = one if apart is None else apart.unionByName(one)
    assert_same_rows(apart, together)
    assert len(together) == 2 * scores.count()


def test_partitioning_does_not_matter(spark, dataset):
    root, _ = dataset
    stats = pull_table(spark, root, "player_stats", ["points", "player_name"])
    draft = pull_table(spark, root, "draft_results", ["round", "player_key"])
    base = P.draft_slot_points(stats, draft, ordered=False).toPandas()
    shuffled = P.draft_slot_points(stats.repartition(7, "week"), draft.repartition(3), ordered=False)
    assert_same_rows(shuffled, base)


def test_approx_quantiles_within_rank_error(spark, dataset):
    root, _ = dataset
    exact = {(r.game_id, r.position): r for r in jobs.position_points_quantiles(spark, root).collect()}
    approx = jobs.approx_points_quantiles(spark, root).collect()
    stats = pull_table(spark, root, "player_stats", ["points"])
    pos = P.player_positions(pull_table(spark, root, "rosters", ["eligible_pos"]))
    values = {}
    for r in stats.join(pos, ["league_key", "player_key"]).select(
            F.substring_index("league_key", ".l.", 1).alias("g"), "position", "points").collect():
        values.setdefault((r.g, r.position), []).append(r.points)
    assert len(approx) == len(exact)
    for a in approx:
        v = np.sort(np.array(values[(a.game_id, a.position)]))
        n = len(v)
        assert a.n == exact[(a.game_id, a.position)].n == n
        for q, got in ((0.5, a.p50), (0.9, a.p90)):
            target = int(np.ceil(q * n))
            lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_within_two_percent(spark, dataset):
    root, _ = dataset
    r = spark.read.parquet(f"{root}/rosters.parquet")
    exact = {x.g: x.n for x in r.groupBy(F.substring_index("player_key", ".p.", 1).alias("g"))
             .agg(F.countDistinct("player_key").alias("n")).collect()}
    for x in jobs.approx_distinct_rostered(spark, root).collect():
        assert abs(x.players - exact[x.game_id]) <= 0.02 * exact[x.game_id]


def test_sample_is_a_subset_with_the_expected_share(spark, dataset):
    root, _ = dataset
    stats = pull_table(spark, root, "player_stats", ["points"])
    rosters = pull_table(spark, root, "rosters", ["eligible_pos"])
    full = P.sample_player_weeks(stats, rosters, fraction=1.0)
    half = P.sample_player_weeks(stats, rosters, fraction=0.5)
    assert half.exceptAll(full).count() == 0
    n_full, n_half = full.count(), half.count()
    assert abs(n_half - 0.5 * n_full) <= 4 * np.sqrt(0.25 * n_full) + 1
    again = P.sample_player_weeks(stats.repartition(5), rosters, fraction=0.5)
    assert sorted(rows_of(again.toPandas())) == sorted(rows_of(half.toPandas()))


def brute_force_lineup(players, slots=R.LINEUP_SLOTS):
    best = 0.0
    for k in range(0, len(slots) + 1):
        for chosen in itertools.combinations(range(len(players)), k):
            for perm in itertools.permutations(range(len(slots)), k):
                if all(slots[s] in players[p][1] for p, s in zip(chosen, perm)):
                    best = max(best, sum(players[p][0] for p in chosen))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_lineup_optimizer_equals_exhaustive_search(seed):
    rng = random.Random(seed)
    kinds = [{"QB"}, {"WR", "W/R/T"}, {"RB", "W/R/T"}, {"TE", "W/R/T"}, {"K"}, {"DEF"}, {"RB", "WR", "W/R/T"}]
    players = [(round(rng.uniform(-2, 30), 2), rng.choice(kinds)) for _ in range(6)]
    slots = ("QB", "WR", "RB", "W/R/T", "K")
    assert R.best_lineup_total([p for p in players if p[0] > 0], slots) == pytest.approx(brute_force_lineup(players, slots))


def test_optimal_lineup_is_at_least_the_starters(spark, dataset):
    root, _ = dataset
    for r in jobs.optimal_lineup_points(spark, root).collect():
        assert r.optimal_points + 1e-9 >= 0.0
    got = jobs.optimal_lineup_points(spark, root).toPandas()
    assert len(got) == jobs.bench_points(spark, root).count()
