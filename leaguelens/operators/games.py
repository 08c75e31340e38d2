"""Matchup reports: team-games, records, all-play, luck, projections and head-to-head history.

All take a `scores` frame with one row per matchup (both sides on the row) and carry
`league_key` in every key, so any number of leagues and seasons run in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C


def game_reference(scores: DataFrame) -> DataFrame:
    """Adds `game_reference`: a league's matchups numbered from 0 by week, then matchup_pos.

    Computed as (matchups in the league's earlier weeks) + (position within the week). The
    running total runs over a per-week count table, and the in-week number over one league-week,
    so no window ever holds a whole league's rows.
    """
    per_week = scores.groupBy("league_key", "week").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("league_key").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_week.select(
        "league_key", "week", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_week = Window.partitionBy("league_key", "week").orderBy("matchup_pos")
    numbered = scores.withColumn("_in_week", F.row_number().over(in_week) - 1)
    # Matchups grow with the leagues, however small their files are, so they are merged, not broadcast.
    return (numbered.join(offsets.hint("merge"), ["league_key", "week"])
            .withColumn("game_reference", (F.col("_offset") + F.col("_in_week")).cast("bigint"))
            .drop("_offset", "_in_week"))


def sides(scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per matchup side, from one pass over `scores` (an `inline` of two structs).

    Columns: the `keep` columns, `side`, `team_key`, `team_name`, `proj`, `act`, and the
    opposing side's `opp_key`, `opp_proj`, `opp_act`.
    """
    def side(n: int, other: int):
        return F.struct(
            F.lit(n).alias("side"),
            F.col(f"team_{n}_key").alias("team_key"),
            F.col(f"team_{n}_name").alias("team_name"),
            F.col(f"team_{n}_proj").alias("proj"),
            F.col(f"team_{n}_act").alias("act"),
            F.col(f"team_{other}_key").alias("opp_key"),
            F.col(f"team_{other}_proj").alias("opp_proj"),
            F.col(f"team_{other}_act").alias("opp_act"),
        )
    return scores.select(*keep, F.inline(F.array(side(1, 2), side(2, 1))))


def matchup_max(scores: DataFrame) -> DataFrame:
    """Adds `max_act` and `max_proj`, the greater side of each matchup; NULL sides are skipped."""
    return (scores.withColumn("max_act", F.greatest("team_1_act", "team_2_act"))
            .withColumn("max_proj", F.greatest("team_1_proj", "team_2_proj")))


def team_games(scores: DataFrame, ordered: bool = True) -> DataFrame:
    """Two rows per matchup, numbered by game, with flags, winner and each side's points."""
    numbered = matchup_max(game_reference(scores))
    out = sides(numbered, keep=("league_key", "game_reference", "week", "is_playoffs", "is_consolation",
                                "is_tied", "winner_key", "max_act", "max_proj"))
    out = out.select("league_key", "game_reference", "side", "week", "is_playoffs", "is_consolation",
                     "is_tied", "winner_key", "team_key", "team_name",
                     F.col("act").alias("actual_points"), F.col("proj").alias("proj_points"),
                     "max_act", "max_proj")
    return out.orderBy("league_key", "game_reference", "side") if ordered else out


def game_results(scores: DataFrame) -> DataFrame:
    """'W' or 'L' for each side of each matchup (every pull kept)."""
    s = sides(scores, keep=("league_key", "pulled_at", "week", "matchup_pos", "winner_key"))
    return s.select("league_key", "pulled_at", "week", "matchup_pos", "side", "team_key",
                    C.game_result("team_key", "winner_key").alias("result"))


def complete_week_flags(week_flags: DataFrame) -> DataFrame:
    """Weeks to keep from per-(league, week) `ok` flags: week w is kept iff every week 1..w is
    present and ok, so a league's first broken or missing week ends it.

    The running count runs over one row per league-week.
    """
    w = Window.partitionBy("league_key").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    flags = week_flags.where(F.col("week") >= 1).withColumn(
        "_ok_so_far", F.sum(F.when(F.col("ok"), 1).otherwise(0)).over(w))
    return flags.where(F.col("ok") & (F.col("_ok_so_far") == F.col("week"))).select("league_key", "week")


MATCHUP_LEAVES = ("winner_key", "team_1_key", "team_1_name", "team_1_proj", "team_1_act",
                  "team_2_key", "team_2_name", "team_2_proj", "team_2_act")


def filter_complete_weeks(scores: DataFrame) -> DataFrame:
    """Matchups of each league's weeks before its first broken week (a week with no matchup, or
    one missing a winner, team, name or points; an empty winner is not missing)."""
    complete = F.lit(True)
    for c in MATCHUP_LEAVES:
        complete = complete & F.col(c).isNotNull()
    flags = scores.groupBy("league_key", "week").agg(F.bool_and(complete).alias("ok"))
    return scores.join(complete_week_flags(flags), ["league_key", "week"], "left_semi")


def regular_season(scores: DataFrame) -> DataFrame:
    return scores.where(~F.col("is_playoffs"))


def _outcomes(scores: DataFrame) -> DataFrame:
    s = sides(scores, keep=("league_key", "week", "is_tied", "winner_key"))
    tie = F.col("is_tied")
    win = ~tie & (F.col("team_key") == F.col("winner_key"))
    return s.select(
        "league_key", "team_key", "week", "act", "opp_act",
        F.when(win, 1).otherwise(0).alias("win"),
        F.when(tie, 1).otherwise(0).alias("tie"),
        F.when(~tie & ~F.coalesce(F.col("team_key") == F.col("winner_key"), F.lit(False)), 1)
        .otherwise(0).alias("loss"))


def team_season_records(scores: DataFrame) -> DataFrame:
    """Regular-season games, wins, losses, ties, points for and against per team."""
    o = _outcomes(regular_season(scores))
    return o.groupBy("league_key", "team_key").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.sum("tie").cast("bigint").alias("ties"),
        F.sum("act").alias("points_for"),
        F.sum("opp_act").alias("points_against"))


def _weekly_ranks(scores: DataFrame) -> DataFrame:
    """Per regular-season league-week, each scored team's count of teams below and level with it.

    The window covers one league-week, whose size is the league's team count.
    """
    s = sides(regular_season(scores), keep=("league_key", "week")).where(F.col("act").isNotNull())
    week = Window.partitionBy("league_key", "week")
    return s.select(
        "league_key", "team_key", "week",
        (F.rank().over(week.orderBy("act")) - 1).alias("below"),
        (F.count(F.lit(1)).over(week.partitionBy("league_key", "week", "act")) - 1).alias("level"),
        F.count(F.lit(1)).over(week).alias("n"))


def all_play_records(scores: DataFrame) -> DataFrame:
    """Record each team would have playing every other team of its league every regular week."""
    r = _weekly_ranks(scores)
    return r.groupBy("league_key", "team_key").agg(
        F.sum("below").cast("bigint").alias("all_play_wins"),
        F.sum(F.col("n") - 1 - F.col("below") - F.col("level")).cast("bigint").alias("all_play_losses"),
        F.sum("level").cast("bigint").alias("all_play_ties"))


def luck_index(scores: DataFrame) -> DataFrame:
    """Actual regular-season wins minus wins expected from weekly scoring rank."""
    r = _weekly_ranks(scores).where(F.col("n") >= 2)
    expected = r.groupBy("league_key", "team_key").agg(
        F.sum((F.col("below") + F.col("level") * 0.5) / (F.col("n") - 1)).alias("expected_wins"))
    records = team_season_records(scores).select("league_key", "team_key", "wins")
    out = records.join(expected, ["league_key", "team_key"], "left")
    out = out.withColumn("expected_wins", F.coalesce("expected_wins", F.lit(0.0)))
    return out.select("league_key", "team_key", "wins", "expected_wins",
                      (F.col("wins") - F.col("expected_wins")).alias("luck"))


def weekly_high_scores(scores: DataFrame) -> DataFrame:
    """The top-scoring team of each league-week, all of them when tied."""
    s = sides(scores, keep=("league_key", "week")).where(F.col("act").isNotNull())
    best = s.groupBy("league_key", "week").agg(F.max("act").alias("act"))
    return (s.join(best, ["league_key", "week", "act"], "left_semi")
            .select("league_key", "week", "team_key", F.col("act").alias("points")).distinct())


def projection_accuracy(scores: DataFrame) -> DataFrame:
    """Mean absolute projection error per side, and how often the projected favorite won."""
    s = sides(scores, keep=("league_key",)).where(F.col("act").isNotNull() & F.col("proj").isNotNull())
    err = s.groupBy("league_key").agg(
        F.count(F.lit(1)).alias("sides"),
        F.avg(F.abs(F.col("act") - F.col("proj"))).alias("mae"))
    fav = scores.where(~F.col("is_tied") & (F.col("team_1_proj") != F.col("team_2_proj")))
    favorite_won = F.when(F.col("team_1_proj") > F.col("team_2_proj"),
                          F.col("team_1_act") > F.col("team_2_act")).otherwise(
                              F.col("team_2_act") > F.col("team_1_act"))
    fav = fav.groupBy("league_key").agg(
        F.count(F.lit(1)).alias("favorites"),
        F.avg(F.coalesce(favorite_won, F.lit(False)).cast("double")).alias("favorite_win_rate"))
    leagues = scores.select("league_key").distinct()
    out = leagues.join(err, "league_key", "left").join(fav, "league_key", "left")
    return out.select("league_key", F.coalesce("sides", F.lit(0)).cast("bigint").alias("sides"), "mae",
                      F.coalesce("favorites", F.lit(0)).cast("bigint").alias("favorites"),
                      "favorite_win_rate")


def standings_consistency(standings: DataFrame, scores: DataFrame) -> DataFrame:
    """Each pull's reported points for and against versus the sums of the same pull's matchups."""
    s = sides(scores, keep=("league_key", "pulled_at"))
    sums = s.groupBy("league_key", "pulled_at", "team_key").agg(
        F.sum("act").alias("computed_for"), F.sum("opp_act").alias("computed_against"))
    j = standings.join(sums, ["league_key", "pulled_at", "team_key"], "left")
    cf = F.coalesce("computed_for", F.lit(0.0))
    ca = F.coalesce("computed_against", F.lit(0.0))
    consistent = (F.abs(F.col("points_for") - cf) < 0.01) & (F.abs(F.col("points_against") - ca) < 0.01)
    return j.select("team_key", "pulled_at", F.col("points_for").alias("reported_for"),
                    cf.alias("computed_for"), F.col("points_against").alias("reported_against"),
                    ca.alias("computed_against"), F.coalesce(consistent, F.lit(False)).alias("consistent"))


def _owned_sides(scores: DataFrame, standings: DataFrame) -> DataFrame:
    owners = standings.select("league_key", "team_key", "owner").distinct()
    s = sides(scores, keep=("league_key", "week", "matchup_pos", "is_tied", "winner_key"))
    return s.join(owners, ["league_key", "team_key"], "left")


def head_to_head_history(scores: DataFrame, standings: DataFrame) -> DataFrame:
    """All-time records between pairs of owners across the seasons of renewed leagues."""
    owners = standings.select("league_key", "team_key", "owner").distinct()
    o1 = owners.select("league_key", F.col("team_key").alias("team_1_key"), F.col("owner").alias("owner_1"))
    o2 = owners.select("league_key", F.col("team_key").alias("team_2_key"), F.col("owner").alias("owner_2"))
    m = scores.join(o1, ["league_key", "team_1_key"], "left").join(o2, ["league_key", "team_2_key"], "left")
    valid = (F.col("owner_1").isNotNull() & F.col("owner_2").isNotNull()
             & (F.col("owner_1") != "--hidden--") & (F.col("owner_2") != "--hidden--")
             & (F.col("owner_1") != F.col("owner_2")))
    first_is_a = F.col("owner_1") < F.col("owner_2")
    m = m.where(valid).select(
        C.league_id_of_league("league_key").alias("league_id"),
        F.when(first_is_a, F.col("owner_1")).otherwise(F.col("owner_2")).alias("owner_a"),
        F.when(first_is_a, F.col("owner_2")).otherwise(F.col("owner_1")).alias("owner_b"),
        F.when(first_is_a, F.col("team_1_key")).otherwise(F.col("team_2_key")).alias("team_a"),
        F.when(first_is_a, F.col("team_2_key")).otherwise(F.col("team_1_key")).alias("team_b"),
        "winner_key", "is_tied")
    return m.groupBy("league_id", "owner_a", "owner_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("team_a") == F.col("winner_key"), 1).otherwise(0)).cast("bigint").alias("wins_a"),
        F.sum(F.when(F.col("team_b") == F.col("winner_key"), 1).otherwise(0)).cast("bigint").alias("wins_b"),
        F.sum(F.when(F.col("is_tied"), 1).otherwise(0)).cast("bigint").alias("ties"))


def owner_career_summary(scores: DataFrame, standings: DataFrame) -> DataFrame:
    """Seasons, regular-season record and points per owner across a renewed league's seasons."""
    records = team_season_records(scores)
    owners = standings.select("league_key", "team_key", "owner").distinct()
    j = records.join(owners, ["league_key", "team_key"])
    return j.groupBy(C.league_id_of_league("league_key").alias("league_id"), "owner").agg(
        F.countDistinct("league_key").alias("seasons"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("losses").cast("bigint").alias("losses"),
        F.sum("ties").cast("bigint").alias("ties"),
        F.sum("points_for").alias("points_for"))
