"""Small rules of keys, filters and stat columns."""

from leaguelens.functions import columns as C
from leaguelens.operators.rosters import filter_teams


def test_league_key_strips_any_white_space(spark):
    df = spark.createDataFrame([("\t390 ", " 12\n")], "g string, l string")
    assert df.select(C.league_key("g", "l")).first()[0] == "390.l.12"


def test_no_chosen_teams_means_all(spark):
    rosters = spark.createDataFrame([("t1",), ("t2",)], "manager_key string")
    none = spark.createDataFrame([], "team_key string")
    assert filter_teams(rosters, none).count() == 2
    assert filter_teams(rosters, spark.createDataFrame([("t1",)], "team_key string")).count() == 1
