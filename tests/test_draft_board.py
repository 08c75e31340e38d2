"""The draft board: forecasts against repeating last season, and a hand-made case."""

import pytest

from leaguelens import jobs
from leaguelens.operators.draft_board import FADE, PRIOR_SEASONS, draft_board, season_averages
from leaguelens.sources.tables import pull_table


def test_forecasts_beat_last_season(spark, data_root):
    board = jobs.draft_board(spark, data_root).toPandas()
    actual = season_averages(pull_table(spark, data_root, "player_stats", ["points"])).toPandas().set_index("player_key")["average"]
    seasons = sorted({int(k.split(".p.")[0]) for k in actual.index} | set(board["season"].astype(int)))
    mean = actual.groupby(lambda k: int(k.split(".p.")[0])).mean()
    errors = []
    for r in board[board["player_key"].isin(actual.index)].itertuples():
        last = seasons[seasons.index(int(r.season)) - 1]
        repeated = actual.get(f"{last}.p.{r.player_key.split('.p.')[1]}", mean[last])
        errors.append((abs(actual[r.player_key] - r.forecast), abs(actual[r.player_key] - repeated)))
    ours, repeated = map(sum, zip(*errors))
    assert len(errors) >= 200 and ours < repeated
    assert board["player_key"].is_unique and int(board["season"].astype(int).min()) > seasons[0]


def test_newcomers_and_veterans(spark):
    # Made-up seasons 9, 10 and 11; the last one has a draft but no results yet.
    stats = spark.createDataFrame([("9.l.1", "9.p.a", 1, 100.0), ("9.l.2", "9.p.a", 1, 200.0), ("10.l.1", "10.p.a", 1, 50.0), ("10.l.1", "10.p.b", 1, 80.0)],
                                  "league_key string, player_key string, week int, points double")
    rosters = spark.createDataFrame([(k, ["QB"]) for k in ("9.p.a", "10.p.a", "10.p.b", "11.p.a", "11.p.c")], "player_key string, eligible_pos array<string>")
    draft = spark.createDataFrame([(k,) for k in ("9.p.a", "10.p.b", "11.p.a", "11.p.c", "11.p.d", None)], "player_key string")
    got = {r.player_key: (r.season, r.position, r.forecast, r.position_rank) for r in draft_board(stats, rosters, draft).collect()}
    usual = (150 + 50 + 80) / 3
    veteran = (50 + FADE * 150 + PRIOR_SEASONS * usual) / (1 + FADE + PRIOR_SEASONS)
    assert got == {"10.p.b": ("10", "QB", 150.0, 1), "11.p.a": ("11", "QB", pytest.approx(veteran), 2 if veteran < usual else 1),
                   "11.p.c": ("11", "QB", pytest.approx(usual), 1 if veteran < usual else 2), "11.p.d": ("11", None, pytest.approx(usual), 1)}
