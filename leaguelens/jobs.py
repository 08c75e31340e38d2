"""Ready-to-run reports over a folder of league tables.

Each function takes a session and the folder holding the Parquet tables (`<root>/<name>.parquet`)
and returns a lazy DataFrame. Flat tables are read as each league's latest pull unless a report
says otherwise; only the columns a report needs are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.functions import columns as C
from leaguelens.operators import acquisitions as AQ
from leaguelens.operators import consensus as CO
from leaguelens.operators import draft_board as DB
from leaguelens.operators import games as G
from leaguelens.operators import lineups as LU
from leaguelens.operators import market as MK
from leaguelens.operators import players as P
from leaguelens.operators import quality as Q
from leaguelens.operators import replays as RP
from leaguelens.operators import rosters as R
from leaguelens.sources.tables import deal_by_keys, latest_rows, pull_table, read_table


# ---------------------------------------------------------------- matchups

def team_games(spark: SparkSession, root: str) -> DataFrame:
    return G.team_games(pull_table(spark, root, "scores"))


def fn_game_result(spark: SparkSession, root: str) -> DataFrame:
    return G.game_results(read_table(spark, root, "scores"))


def fn_matchup_max(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "scores")
    return G.matchup_max(s).select("league_key", "pulled_at", "week", "matchup_pos", "max_act", "max_proj")


def filter_complete_weeks(spark: SparkSession, root: str) -> DataFrame:
    s = pull_table(spark, root, "scores")
    return G.filter_complete_weeks(s).select("league_key", "week", "matchup_pos", "winner_key")


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return G.team_season_records(pull_table(spark, root, "scores"))


def all_play_records(spark: SparkSession, root: str) -> DataFrame:
    return G.all_play_records(pull_table(spark, root, "scores"))


def luck_index(spark: SparkSession, root: str) -> DataFrame:
    return G.luck_index(pull_table(spark, root, "scores"))


def weekly_high_scores(spark: SparkSession, root: str) -> DataFrame:
    return G.weekly_high_scores(pull_table(spark, root, "scores"))


def projection_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return G.projection_accuracy(pull_table(spark, root, "scores"))


def standings_consistency(spark: SparkSession, root: str) -> DataFrame:
    return G.standings_consistency(read_table(spark, root, "standings"), read_table(spark, root, "scores"))


def head_to_head_history(spark: SparkSession, root: str) -> DataFrame:
    return G.head_to_head_history(pull_table(spark, root, "scores"),
                                  pull_table(spark, root, "standings", ["owner"]))


def owner_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return G.owner_career_summary(pull_table(spark, root, "scores"),
                                  pull_table(spark, root, "standings", ["owner"]))


# ---------------------------------------------------------------- rosters

def distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_players(read_table(spark, root, "rosters"))


def agg_weeks_owned(spark: SparkSession, root: str) -> DataFrame:
    return R.weeks_owned(pull_table(spark, root, "rosters", ["manager_key", "player_name"]),
                         pull_table(spark, root, "standings", ["owner"]))


def filter_weeks(spark: SparkSession, root: str, max_week: int = 8) -> DataFrame:
    r = read_table(spark, root, "rosters")
    return R.filter_weeks(r, max_week).select("league_key", "pulled_at", "week", "manager_key", "player_key", "pos")


def filter_teams(spark: SparkSession, root: str, teams=None) -> DataFrame:
    r = pull_table(spark, root, "rosters", ["manager_key", "pos"])
    return R.filter_teams(r, teams).select("league_key", "week", "manager_key", "player_key", "pos")


def bye_week_starts(spark: SparkSession, root: str) -> DataFrame:
    return R.bye_week_starts(pull_table(spark, root, "rosters", ["manager_key", "pos", "bye_week"]))


def bench_points(spark: SparkSession, root: str) -> DataFrame:
    return R.bench_points(pull_table(spark, root, "rosters", ["manager_key", "pos"]),
                          pull_table(spark, root, "player_stats", ["points"]))


def optimal_lineup_points(spark: SparkSession, root: str) -> DataFrame:
    return R.optimal_lineup_points(pull_table(spark, root, "rosters", ["manager_key", "pos", "eligible_pos"]),
                                   pull_table(spark, root, "player_stats", ["points"]))


def roster_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.roster_transactions(pull_table(spark, root, "rosters", ["manager_key"]))


def roster_stints(spark: SparkSession, root: str) -> DataFrame:
    return R.roster_stints(pull_table(spark, root, "rosters", ["manager_key"]))


def trade_detection(spark: SparkSession, root: str) -> DataFrame:
    return R.trade_detection(pull_table(spark, root, "rosters", ["manager_key"]))


def ownership_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.ownership_rates(pull_table(spark, root, "rosters", []))


def top_rostered_players(spark: SparkSession, root: str) -> DataFrame:
    return R.top_rostered_players(pull_table(spark, root, "rosters", []))


def owner_opponents(spark: SparkSession, root: str) -> DataFrame:
    return R.owner_opponents(pull_table(spark, root, "rosters", ["manager_key"]),
                             pull_table(spark, root, "standings", ["owner"]),
                             pull_table(spark, root, "scores"))


def distinct_owner_pairs(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_owner_pairs(pull_table(spark, root, "rosters", ["manager_key"]),
                                  pull_table(spark, root, "standings", ["owner"]),
                                  pull_table(spark, root, "scores"))


def join_team_games(spark: SparkSession, root: str) -> DataFrame:
    r = R.team_game_of_rows(pull_table(spark, root, "rosters", ["manager_key"]), pull_table(spark, root, "scores"))
    return r.select("league_key", "player_key", "week", "manager_key", "game_reference", "actual_points",
                    "proj_points", "game_result")


def join_roster_stats(spark: SparkSession, root: str) -> DataFrame:
    r = pull_table(spark, root, "rosters", ["manager_key", "pos", "player_name"]).select(
        "league_key", "player_key", "week", "manager_key", "pos", F.col("player_name").alias("roster_name"))
    s = pull_table(spark, root, "player_stats", ["player_name", "points"]).select(
        "league_key", "player_key", "week", F.col("player_name").alias("stats_name"), "points")
    return r.join(s, ["league_key", "player_key", "week"], "full").select(
        "league_key", "player_key", "week", "manager_key", "pos", "roster_name", "stats_name", "points")


# ---------------------------------------------------------------- players and draft

def join_stat_names(spark: SparkSession, root: str) -> DataFrame:
    return P.join_stat_names(pull_table(spark, root, "player_stats", ["stats"]),
                             pull_table(spark, root, "stat_categories", ["name"]))


def unknown_stat_ids(spark: SparkSession, root: str) -> DataFrame:
    return P.unknown_stat_ids(pull_table(spark, root, "player_stats", ["stats"]),
                              pull_table(spark, root, "stat_categories", []))


def join_draft(spark: SparkSession, root: str) -> DataFrame:
    j = P.join_draft(pull_table(spark, root, "player_stats", ["points", "player_name"]),
                     pull_table(spark, root, "draft_results", ["round", "team_key", "player_key"]))
    return j.select("league_key", "player_key", "week", "points", "pick", "round", "team_key")


def join_drafted_by(spark: SparkSession, root: str) -> DataFrame:
    j = P.join_drafted_by(pull_table(spark, root, "player_stats", ["points", "player_name"]),
                          pull_table(spark, root, "draft_results", ["round", "team_key", "player_key"]),
                          pull_table(spark, root, "standings", ["owner"]))
    return j.select("league_key", "player_key", "week", "pick", "round", "drafted_by")


def semi_rostered_players(spark: SparkSession, root: str) -> DataFrame:
    s = P.semi_rostered_players(pull_table(spark, root, "player_stats", ["points"]),
                                pull_table(spark, root, "rosters", []))
    return s.select("league_key", "player_key", "week", "points")


def draft_slot_points(spark: SparkSession, root: str) -> DataFrame:
    return P.draft_slot_points(pull_table(spark, root, "player_stats", ["points", "player_name"]),
                               pull_table(spark, root, "draft_results", ["round", "player_key"]))


def limit_head(spark: SparkSession, root: str) -> DataFrame:
    return P.limit_head(draft_slot_points(spark, root), 5)


def points_by_pick(spark: SparkSession, root: str) -> DataFrame:
    return P.points_by_pick(pull_table(spark, root, "player_stats", ["points", "player_name"]),
                            pull_table(spark, root, "draft_results", ["round", "player_key"]))


def points_by_draft_round(spark: SparkSession, root: str) -> DataFrame:
    return P.points_by_draft_round(pull_table(spark, root, "player_stats", ["points"]),
                                   pull_table(spark, root, "draft_results", ["round", "player_key"]))


def draft_pick_value(spark: SparkSession, root: str) -> DataFrame:
    return P.draft_pick_value(pull_table(spark, root, "player_stats", ["points"]),
                              pull_table(spark, root, "draft_results", ["round", "player_key"]))


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.player_season_totals(pull_table(spark, root, "player_stats", ["points"]))


def stat_leaders(spark: SparkSession, root: str) -> DataFrame:
    return P.stat_leaders(pull_table(spark, root, "player_stats", ["stats"]),
                          pull_table(spark, root, "stat_categories", ["name"]))


def position_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.position_points_quantiles(pull_table(spark, root, "player_stats", ["points"]),
                                       pull_table(spark, root, "rosters", ["eligible_pos"]))


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_points_quantiles(pull_table(spark, root, "player_stats", ["points"]),
                                     pull_table(spark, root, "rosters", ["eligible_pos"]))


def approx_distinct_rostered(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_rostered(read_table(spark, root, "rosters").select("player_key"))


def sample_player_weeks(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    return P.sample_player_weeks(pull_table(spark, root, "player_stats", ["points"]),
                                 pull_table(spark, root, "rosters", ["eligible_pos"]), fraction)


# ---------------------------------------------------------------- keys and labels

def fn_league_key(spark: SparkSession, root: str) -> DataFrame:
    return Q.registry_keys(read_table(spark, root, "league_registry"))


def fn_game_id(spark: SparkSession, root: str) -> DataFrame:
    keys = read_table(spark, root, "player_stats").select("player_key").distinct()
    return keys.select("player_key", C.game_id_of_player("player_key").alias("game_id"))


def fn_league_year(spark: SparkSession, root: str) -> DataFrame:
    keys = read_table(spark, root, "player_stats").select("player_key").distinct()
    return keys.select("player_key", C.season_label(C.game_id_of_player("player_key")).alias("league_year"))


def filter_season(spark: SparkSession, root: str, years=(2019, 2021)) -> DataFrame:
    s = read_table(spark, root, "player_stats").select("league_key", "pulled_at", "week", "player_key", "points")
    return Q.filter_season(s, read_table(spark, root, "league_registry"), years)


# ---------------------------------------------------------------- quality

def grain_checks(spark: SparkSession, root: str) -> DataFrame:
    names = ("standings", "scores", "rosters", "player_stats", "draft_results")
    return Q.grain_checks({n: read_table(spark, root, n) for n in names})


def stat_corrections(spark: SparkSession, root: str) -> DataFrame:
    return Q.stat_corrections(read_table(spark, root, "player_stats"))


def league_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.league_season_summary(
        pull_table(spark, root, "standings", []), pull_table(spark, root, "scores", []),
        pull_table(spark, root, "rosters", []), pull_table(spark, root, "player_stats", []),
        pull_table(spark, root, "draft_results", []))


# ---------------------------------------------------------------- stored responses

def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def scan_xml_payloads(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.describe_payloads(_payloads(spark, root))


def validate_payloads(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Classifies every response and writes those that are not ok to a quarantine table."""
    from leaguelens.session import fresh_folder, stored
    from leaguelens.sources import payloads as PL
    payloads = _payloads(spark, root)
    classes = stored(PL.classify_payloads(payloads), "response-classes")
    target = quarantine_dir or fresh_folder(spark, "quarantine")
    (payloads.join(classes.where(F.col("status") != "ok").select("payload_id", F.col("status").alias("reason")),
                   "payload_id").write.mode("errorifexists").parquet(target))
    return classes


def latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.latest_payloads(_payloads(spark, root))


def scan_teams(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_teams(_payloads(spark, root))


def scan_standings(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_standings(_payloads(spark, root))


def scan_scores(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_scores(_payloads(spark, root))


def scan_rosters(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_rosters(_payloads(spark, root)).select(*PL.ROSTER_COLUMNS)


def scan_stat_categories(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_stat_categories(_payloads(spark, root))


def scan_player_stats(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_player_stats(_payloads(spark, root))


def scan_draft(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_draft(_payloads(spark, root))


def scan_game_catalog(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.scan_game_catalog(_payloads(spark, root))


def fn_bye_week(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    r = PL.scan_rosters(_payloads(spark, root))
    return r.select("league_key", "week", F.col("manager_key").alias("team_key"), "player_key", "bye_text", "bye_week")


def fn_eligible_positions(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    r = PL.scan_rosters(_payloads(spark, root))
    return r.select("league_key", "week", F.col("manager_key").alias("team_key"), "player_key", "eligible_pos",
                    F.size("eligible_pos").cast("int").alias("n"))


def fn_numeric_casts(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.numeric_casts(_payloads(spark, root))


def quarantine_bad_stats(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.sources import payloads as PL
    return PL.quarantine_bad_stats(_payloads(spark, root))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The requests that still lack a usable response."""
    from leaguelens.sources import refetch
    return refetch.refetch_plan(_payloads(spark, root))


def parse_league_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the five league tables parsed from stored responses; returns rows per league and table."""
    from leaguelens.session import fresh_folder
    from leaguelens.sources import payloads as PL
    return PL.write_league_tables(_payloads(spark, root), out_dir or fresh_folder(spark, "league-tables"))


# ---------------------------------------------------------------- seasons seen again

def acquisition_points(spark: SparkSession, root: str) -> DataFrame:
    """How much of each team's scoring came from drafted, traded and picked-up players."""
    return AQ.acquisition_points(pull_table(spark, root, "rosters", ["manager_key", "pos"]),
                                 pull_table(spark, root, "player_stats", ["points"]),
                                 pull_table(spark, root, "draft_results", ["player_key", "team_key"]))


def restated_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Every matchup recomputed from its starters' latest stats."""
    return RP.restated_matchups(pull_table(spark, root, "scores"), pull_table(spark, root, "rosters", ["manager_key", "pos"]),
                                pull_table(spark, root, "player_stats", ["points"]))


def what_if_scoring(spark: SparkSession, root: str, per_unit: dict[str, float] | None = None) -> DataFrame:
    """Final ranking of each league under changed scoring rules, next to the real one.

    Repeated player-weeks are told by a hash of their stats once these are scored, since whole lists of
    stats would fill the memory of the tasks that compare them.
    """
    stats = latest_rows(read_table(spark, root, "player_stats").select("league_key", "pulled_at", "player_key", "week", "stats"))
    extra = RP.extra_points(stats.withColumn("stats_hash", F.xxhash64("stats")), pull_table(spark, root, "stat_categories", ["name"]),
                            per_unit or {"Passing Touchdowns": 2.0, "Interceptions": -1.0})
    return RP.rescored_ranks(pull_table(spark, root, "scores"), pull_table(spark, root, "rosters", ["manager_key", "pos"]),
                             deal_by_keys(extra).dropDuplicates())


def lineup_advice(spark: SparkSession, root: str) -> DataFrame:
    """Each team's lineup from week 10 on, advised from what was known before the games."""
    return LU.lineup_advice(pull_table(spark, root, "rosters", ["manager_key", "pos", "eligible_pos", "bye_week"]),
                            pull_table(spark, root, "player_stats", ["points", "stats"]))


def official_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """The current value of each player's weekly stats over all leagues, and how many leagues hold an outdated one."""
    return CO.official_player_stats(read_table(spark, root, "player_stats"))


def player_week_teams(spark: SparkSession, root: str) -> DataFrame:
    """The professional team each player belonged to in each week."""
    return CO.player_week_teams(read_table(spark, root, "rosters"))


def value_over_replacement(spark: SparkSession, root: str) -> DataFrame:
    """Season points of each player above what a replacement of the same position scored."""
    return MK.value_over_replacement(pull_table(spark, root, "rosters", ["pos", "eligible_pos"]), pull_table(spark, root, "player_stats", ["points"]))


def trade_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Which team won each trade, by the points the exchanged players scored afterwards."""
    return MK.trade_outcomes(pull_table(spark, root, "rosters", ["manager_key"]), pull_table(spark, root, "player_stats", ["points"]))


def waiver_advice(spark: SparkSession, root: str) -> DataFrame:
    """Which free player each team should pick up each week, and whom to drop."""
    return MK.waiver_advice(pull_table(spark, root, "rosters", ["manager_key", "eligible_pos"]), pull_table(spark, root, "player_stats", ["points", "stats"]))


def draft_board(spark: SparkSession, root: str) -> DataFrame:
    """Forecast season points and position ranks of each season's drafted players, from earlier seasons."""
    return DB.draft_board(pull_table(spark, root, "player_stats", ["points"]), pull_table(spark, root, "rosters", ["eligible_pos"]),
                          pull_table(spark, root, "draft_results", ["player_key"]))


# ---------------------------------------------------------------- master table

def master_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "rosters": pull_table(spark, root, "rosters"),
        "player_stats": pull_table(spark, root, "player_stats"),
        "standings": pull_table(spark, root, "standings"),
        "scores": pull_table(spark, root, "scores"),
        "draft_results": pull_table(spark, root, "draft_results"),
        "stat_categories": pull_table(spark, root, "stat_categories"),
    }


def build_master(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.plans import master as M
    return M.build_master(**master_inputs(spark, root))


def master_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """The master table of every league, built from its stored responses."""
    from leaguelens.plans import master as M
    return M.master_from_responses(_payloads(spark, root))


def agg_shape(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.plans import master as M
    return M.shape(M.build_master(**master_inputs(spark, root), materialize=False))


# ---------------------------------------------------------------- streams over stored responses

def fetch_rate_windows(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from leaguelens.session import fresh_folder
    from leaguelens.streaming import payload_stream as S
    return S.fetch_rate_windows(spark, root, state_dir or fresh_folder(spark, "fetch-rates"), glob="payloads.parquet")


def live_scoreboard_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from leaguelens.session import fresh_folder
    from leaguelens.streaming import payload_stream as S
    return S.live_scoreboard(spark, root, state_dir or fresh_folder(spark, "live-scores"), glob="payloads.parquet")


def stream_payload_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from leaguelens.session import fresh_folder
    from leaguelens.streaming import payload_stream as S
    return S.payload_ingest(spark, root, state_dir or fresh_folder(spark, "ingest-counts"), glob="payloads.parquet")


# ---------------------------------------------------------------- current tables

def upsert_current_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merges every pull into five current tables; returns the current player stats."""
    from leaguelens.plans import current as CT
    from leaguelens.session import fresh_folder
    target = out_dir or fresh_folder(spark, "current-tables")
    tables = CT.write_current_tables({n: read_table(spark, root, n) for n in CT.CURRENT_KEYS}, target)
    return tables["player_stats"].select("league_key", "player_key", "week", "pulled_at", "player_name", "points")


# ---------------------------------------------------------------- ratings and models

def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import ratings as RT
    return RT.elo_ratings(pull_table(spark, root, "scores"))


def power_rank_scores(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import ratings as RT
    return RT.power_rank_scores(pull_table(spark, root, "scores"))


def owner_identity_links(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import ratings as RT
    return RT.owner_identity_links(pull_table(spark, root, "standings", ["owner", "name"]))


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import models as MD
    return MD.win_probability_model(pull_table(spark, root, "scores"))


def player_points_forecast(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import models as MD
    return MD.player_points_forecast(pull_table(spark, root, "player_stats", ["points"]))


def scoring_weights_fit(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import models as MD
    return MD.scoring_weights_fit(pull_table(spark, root, "player_stats", ["points", "stats"]),
                                  pull_table(spark, root, "stat_categories", ["name"]))


def playoff_odds_simulation(spark: SparkSession, root: str) -> DataFrame:
    from leaguelens.operators import models as MD
    return MD.playoff_odds_simulation(read_table(spark, root, "scores"), read_table(spark, root, "standings"),
                                      read_table(spark, root, "league_schedule"))


def sink_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exports the master table as CSV (arrays joined with '|') and returns the files read back."""
    from leaguelens.plans import master as M
    from leaguelens.session import fresh_folder
    from leaguelens.sources.files import export_csv
    target = out_dir or fresh_folder(spark, "master-csv")
    master = M.build_master(**master_inputs(spark, root))
    export_csv(master, target)
    return spark.read.option("header", True).option("escape", '"').csv(target)


def pivot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stats of rostered players: one zero-filled column per usual stat, and a map of the
    other stats that the player's league names."""
    from leaguelens.plans import master as M
    stats = P.semi_rostered_players(pull_table(spark, root, "player_stats"), pull_table(spark, root, "rosters", []))
    categories = pull_table(spark, root, "stat_categories", ["name"])
    wide = M.wide_player_stats(stats, categories, others="other_stats")
    return wide.withColumn("points", F.coalesce("points", F.lit(0.0))).drop("pulled_at")


def join_standings(spark: SparkSession, root: str) -> DataFrame:
    """Roster slots with the rostering team's owner and season record; standings teams without
    roster rows are kept with NULL player and week."""
    r = pull_table(spark, root, "rosters", ["manager_key"]).select("league_key", "player_key", "week", "manager_key")
    s = pull_table(spark, root, "standings").select(
        "league_key", F.col("team_key").alias("manager_key"), "owner", "trades", "moves", "draft_grade",
        "points_for", "points_against", "percentage", "rank", "playoff_seed")
    return r.join(s, ["league_key", "manager_key"], "full").withColumnRenamed("manager_key", "team_key")


def join_weeks_owned(spark: SparkSession, root: str) -> DataFrame:
    """Each player-week of stats with the weeks owned of its (stats-side) name."""
    owned = R.weeks_owned(pull_table(spark, root, "rosters", ["manager_key", "player_name"]),
                          pull_table(spark, root, "standings", ["owner"]))
    stats = pull_table(spark, root, "player_stats", ["player_name"]).select("league_key", "player_key", "week",
                                                                            "player_name")
    return stats.join(owned, ["league_key", "player_name"], "left")


def draft_slot_points_rostered(spark: SparkSession, root: str) -> DataFrame:
    """Points by draft slot read off the master table, so only players rostered in some week of
    their league count."""
    from leaguelens.plans import master as M
    return M.draft_slot_points_from_master(build_master(spark, root))
