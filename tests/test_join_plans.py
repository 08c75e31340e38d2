"""Joins between tables that grow together are merged: their files are small, their rows in memory are not."""

import re

import pytest

from leaguelens import jobs
from leaguelens.sources.tables import pull_table

MERGED = ["semi_rostered_players", "pivot_stats", "agg_shape"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MERGED)
def test_player_tables_are_never_broadcast(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, data_root))
    assert re.search(r"SortMergeJoin \[league_key#\d+, player_key#\d+\]", plan)
    assert not re.search(r"BroadcastHashJoin \[league_key#\d+, (player_key|stats_name|game_reference)#", plan)


def test_a_pull_is_dealt_by_player_not_by_league(spark, data_root):
    plan = plan_of(pull_table(spark, data_root, "player_stats", ["stats"]))
    dealt = re.findall(r"Exchange hashpartitioning\((.*)\), REPARTITION_BY_NUM", plan)
    assert len(dealt) == 1 and "player_key" in dealt[0] and "stats" not in dealt[0]


@pytest.mark.parametrize("name", ["agg_shape"])
def test_games_are_never_broadcast(spark, data_root, name):
    assert not re.search(r"BroadcastHashJoin \[league_key#\d+, manager_key#\d+, week#", plan_of(getattr(jobs, name)(spark, data_root)))


@pytest.mark.parametrize("name", ["join_stat_names", "stat_leaders", "scoring_weights_fit"])
def test_single_stats_are_never_shuffled(spark, data_root, name):
    """Player-weeks are joined with their league's names; their stats are listed after that."""
    assert not re.search(r"Join \[league_key#\d+, (stat_id#|s#\d+\.stat_id)", plan_of(getattr(jobs, name)(spark, data_root)))


def test_matchups_are_merged_with_their_week(spark, data_root):
    plan = plan_of(jobs.team_games(spark, data_root))
    assert re.search(r"SortMergeJoin \[league_key#\d+, week#", plan) and not re.search(r"BroadcastHashJoin \[league_key#\d+, week#", plan)


def test_rescoring_compares_no_lists_of_stats(spark, data_root):
    """Repeated player-weeks are dropped after scoring, when a row is small."""
    plan = plan_of(jobs.what_if_scoring(spark, data_root))
    assert "stats_hash#" in plan and not re.search(r"Aggregate\(keys=\[.*\bstats#", plan)
