"""Stored provider responses, turned into league tables.

A payloads table holds one row per fetched response: the request (league, resource, week, team,
chunk), fetch time, HTTP status and body. Jobs here classify responses, keep the latest good one
per request, and flatten each resource into typed rows. Parsing runs on the executors with a
declared schema per resource; nothing is parsed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C
from leaguelens.operators.games import complete_week_flags
from leaguelens.session import stored
from leaguelens.sources import xml as X

REQUEST_COLUMNS = ["payload_id", "league_key", "resource", "week", "team_key", "chunk", "fetched_at"]


def describe_payloads(payloads: DataFrame) -> DataFrame:
    """Per payload: whether the body is well-formed XML, its root's local name and whether the
    root declares a default namespace."""
    rows = X.with_parse(payloads.select("payload_id", "resource", "payload"), None)
    wf = F.col("_x._corrupt_record").isNull() & (F.trim("payload") != "") & F.col("_root").isNotNull()
    return rows.select(
        "payload_id", "resource", F.coalesce(wf, F.lit(False)).alias("well_formed"),
        F.when(wf, F.col("_root")).alias("root"),
        F.when(wf, X.declares_default_namespace(F.col("payload"))).alias("has_namespace"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Each response as 'ok' or by its first failure: rate_limited, http_error, malformed,
    error_document or wrong_container."""
    rows = X.with_parse(payloads.select("payload_id", "league_key", "resource", "http_status", "payload"),
                        X.CONTAINER_SCHEMA)
    has_container = F.lit(False)
    for resource in X.CONTAINERS:
        has_container = F.when(F.col("resource") == resource, X.container_present(F.col("_x"), resource)) \
            .otherwise(has_container)
    wf = F.col("_x._corrupt_record").isNull() & (F.trim("payload") != "") & F.col("_root").isNotNull()
    status = (F.when(F.col("http_status") == 999, "rate_limited")
              .when(F.col("http_status") != 200, "http_error")
              .when(~F.coalesce(wf, F.lit(False)), "malformed")
              .when(F.col("_root") != X.ROOT_ELEMENT, "error_document")
              .when(~has_container, "wrong_container")
              .otherwise("ok"))
    return rows.select("payload_id", "league_key", "resource", status.alias("status"))


def latest_per_request(rows: DataFrame, good_col: str | None = None) -> DataFrame:
    """The row with the greatest fetched_at per request (NULLs equal), ties to the greater id;
    with `good_col`, the latest among the request's good rows, and no row if none is good.

    The window holds one request's re-fetches, a handful of rows.
    """
    order = [F.desc("fetched_at"), F.desc("payload_id")]
    if good_col:
        order = [F.desc(good_col)] + order
    w = Window.partitionBy(*X.REQUEST_KEY).orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    keep = F.col("_rank") == 1
    if good_col:
        keep = keep & F.col(good_col)
    return ranked.where(keep).drop("_rank")


def good_responses(payloads: DataFrame, resource: str, latest: bool = True, schema: str | None = None) -> DataFrame:
    """Responses of one resource with the body parsed into `x` (NULL unless good); with
    `latest`, only the latest good response per request. `schema` replaces the resource's usual one."""
    rows = payloads.where(F.col("resource") == resource).select(*REQUEST_COLUMNS, "http_status", "payload")
    rows = X.parsed_responses(rows, schema or X.RESOURCE_SCHEMAS[resource], resource).drop("payload", "http_status", "_wf")
    return latest_per_request(rows, "_good") if latest else rows


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The latest good response per request; requests without one give no row."""
    ok = classify_payloads(payloads).where(F.col("status") == "ok").select("payload_id")
    good = payloads.select(*REQUEST_COLUMNS).join(ok, "payload_id", "left_semi")
    return latest_per_request(good).select(*REQUEST_COLUMNS)


def scan_teams(payloads: DataFrame) -> DataFrame:
    r = good_responses(payloads, "teams")
    return r.select("league_key", F.explode("x.league.teams.team").alias("t")).select(
        "league_key", F.col("t.team_key").alias("team_key"), F.col("t.name").alias("team_name"))


def scan_standings(payloads: DataFrame) -> DataFrame:
    r = good_responses(payloads, "standings")
    t = r.select("league_key", F.explode("x.league.standings.teams.team").alias("t"))
    ts = F.col("t.team_standings")
    return t.select(
        "league_key", F.col("t.team_key").alias("team_key"), F.col("t.name").alias("name"),
        F.get(F.col("t.managers.manager"), 0)["nickname"].alias("owner"),
        C.number_or_null(F.col("t.number_of_trades"), "int").alias("trades"),
        C.number_or_null(F.col("t.number_of_moves"), "int").alias("moves"),
        F.col("t.draft_grade").alias("draft_grade"),
        C.number_or_null(ts["points_for"]).alias("points_for"),
        C.number_or_null(ts["points_against"]).alias("points_against"),
        C.number_or_null(ts["outcome_totals"]["percentage"]).alias("percentage"),
        C.number_or_null(ts["rank"], "int").alias("rank"),
        C.number_or_null(ts["playoff_seed"], "int").alias("playoff_seed"))


def _flag(text) -> F.Column:
    return F.when(text == "1", True).when(text == "0", False)


SCORE_COLUMNS = ["league_key", "week", "matchup_pos", "is_playoffs", "is_consolation", "is_tied", "winner_key",
                 "team_1_key", "team_1_name", "team_1_proj", "team_1_act",
                 "team_2_key", "team_2_name", "team_2_proj", "team_2_act"]


def scan_matchups(payloads: DataFrame, latest: bool = True) -> DataFrame:
    """Matchup rows of the latest good scoreboard per week (or of all good ones), plus `status` and
    `complete` (all leaves present for two teams)."""
    r = good_responses(payloads, "scoreboard", latest)
    m = r.select("league_key", "week", "fetched_at", "payload_id",
                 F.posexplode("x.league.scoreboard.matchups.matchup").alias("matchup_pos", "m"))
    teams = F.col("m.teams.team")
    cols = [F.col("m.status").alias("status"),
            _flag(F.col("m.is_playoffs")).alias("is_playoffs"),
            _flag(F.col("m.is_consolation")).alias("is_consolation"),
            _flag(F.col("m.is_tied")).alias("is_tied"),
            F.col("m.winner_team_key").alias("winner_key")]
    leaves = [F.col(f"m.{c}").isNotNull() for c in ("is_playoffs", "is_consolation", "is_tied", "winner_team_key")]
    for n in (1, 2):
        t = F.get(teams, n - 1)
        cols += [t["team_key"].alias(f"team_{n}_key"), t["name"].alias(f"team_{n}_name"),
                 C.number_or_null(t["team_projected_points"]["total"]).alias(f"team_{n}_proj"),
                 C.number_or_null(t["team_points"]["total"]).alias(f"team_{n}_act")]
        leaves += [t["team_key"].isNotNull(), t["name"].isNotNull(),
                   t["team_points"]["total"].isNotNull(), t["team_projected_points"]["total"].isNotNull()]
    complete = leaves[0]
    for x in leaves[1:]:
        complete = complete & x
    return m.select("league_key", "week", F.col("matchup_pos").cast("int").alias("matchup_pos"),
                    "fetched_at", "payload_id", *cols, F.coalesce(complete, F.lit(False)).alias("complete"))


def scan_scores(payloads: DataFrame) -> DataFrame:
    return scan_matchups(payloads).select(*SCORE_COLUMNS)


def cut_broken_weeks(matchups: DataFrame) -> DataFrame:
    """Matchups of the weeks before each league's first broken scoreboard week: a week without
    matchups, or with a matchup missing a leaf, ends the league's scores."""
    flags = matchups.groupBy("league_key", "week").agg(F.bool_and("complete").alias("ok"))
    return matchups.join(complete_week_flags(flags), ["league_key", "week"], "left_semi")


def scan_rosters(payloads: DataFrame) -> DataFrame:
    r = good_responses(payloads, "roster")
    p = r.select("league_key", "week", F.col("team_key").alias("request_team_key"),
                 F.col("x.team.name").alias("manager"), F.col("x.team.team_key").alias("manager_key"),
                 F.explode("x.team.roster.players.player").alias("p"))
    return p.select(
        "league_key", "week", "manager", "manager_key", "request_team_key",
        F.col("p.name.full").alias("player_name"), F.col("p.player_key").alias("player_key"),
        F.col("p.editorial_team_full_name").alias("team_name"),
        F.col("p.selected_position.position").alias("pos"),
        F.coalesce(F.col("p.eligible_positions.position"), F.array().cast("array<string>")).alias("eligible_pos"),
        F.col("p.bye_weeks.week").alias("bye_text"),
        C.is_bye_week(F.col("week"), F.col("p.bye_weeks.week")).alias("bye_week"))


ROSTER_COLUMNS = ["league_key", "week", "manager", "manager_key", "player_name", "player_key", "team_name", "pos",
                  "eligible_pos", "bye_week"]


def scan_stat_categories(payloads: DataFrame) -> DataFrame:
    r = good_responses(payloads, "settings")
    s = r.select("league_key", F.explode("x.league.settings.stat_categories.stats.stat").alias("s"))
    return s.select("league_key", F.col("s.stat_id").alias("stat_id"), F.col("s.name").alias("name"))


def _player_stat_rows(r: DataFrame) -> DataFrame:
    p = r.select("payload_id", "league_key", "week", F.explode("x.league.players.player").alias("p"))
    return p.select(
        "payload_id", "league_key", "week", F.col("p.player_key").alias("player_key"),
        F.col("p.name.full").alias("player_name"),
        C.number_or_null(F.col("p.player_points.total")).alias("points"),
        F.posexplode_outer("p.player_stats.stats.stat").alias("stat_pos", "s")).select(
        "payload_id", "league_key", "week", "player_key", "player_name", "points",
        F.col("stat_pos").cast("int").alias("stat_pos"), F.col("s.stat_id").alias("stat_id"),
        F.col("s.value").alias("value"))


def scan_player_stats(payloads: DataFrame) -> DataFrame:
    return _player_stat_rows(good_responses(payloads, "players")).drop("payload_id")


def scan_player_weeks(payloads: DataFrame) -> DataFrame:
    """One row per player and week with its stats as a list. A player that moved to another chunk
    between fetches counts once, as last fetched."""
    p = good_responses(payloads, "players").select(
        "league_key", "week", "fetched_at", "payload_id", F.explode("x.league.players.player").alias("p"))
    stats = F.transform("p.player_stats.stats.stat", lambda s: F.struct(
        s["stat_id"].alias("stat_id"), C.decimal_or_null(s["value"]).alias("value")))
    week = F.struct(F.col("p.name.full").alias("player_name"), C.number_or_null(F.col("p.player_points.total")).alias("points"),
                    stats.alias("stats"))
    latest = p.groupBy("league_key", F.col("p.player_key").alias("player_key"), "week").agg(
        F.max_by(week, F.struct("fetched_at", "payload_id")).alias("w"))
    return latest.select("league_key", "player_key", "week", "w.*")


def numeric_casts(payloads: DataFrame) -> DataFrame:
    """Each stat value of the latest players responses cast to a number, flagging text that is
    not one; empty text is an accepted NULL."""
    s = scan_player_stats(payloads).where(F.col("stat_pos").isNotNull())
    ok = C.is_decimal_text("value") | (F.col("value") == "")
    return s.select("league_key", "week", "player_key", "stat_pos", "value",
                    C.decimal_or_null("value").alias("num"), F.coalesce(ok, F.lit(False)).alias("ok"))


def quarantine_bad_stats(payloads: DataFrame) -> DataFrame:
    """Stat values that are not numbers, in every well-formed players response with status 200."""
    rows = payloads.where((F.col("resource") == "players") & (F.col("http_status") == 200)).select(
        *REQUEST_COLUMNS, "http_status", "payload")
    # Every well-formed fetch with status 200 counts here, whatever its root.
    parsed = X.parsed_responses(rows, X.RESOURCE_SCHEMAS["players"], require_root=False)
    s = _player_stat_rows(parsed)
    return (s.where(F.col("value").isNotNull() & ~C.is_decimal_text("value"))
            .select("payload_id", "league_key", "week", "player_key", "stat_id", "value"))


def scan_draft(payloads: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Every pick. `extra` names further elements of a pick, such as an auction's `cost`, to read as text."""
    extra = list(extra)
    schema = X.RESOURCE_SCHEMAS["draftresults"].replace("player_key string", ", ".join(f"`{c}` string" for c in ["player_key", *extra]))
    r = good_responses(payloads, "draftresults", schema=schema)
    d = r.select("league_key", F.explode("x.league.draft_results.draft_result").alias("d"))
    return d.select("league_key", C.number_or_null(F.col("d.pick"), "int").alias("pick"),
                    C.number_or_null(F.col("d.round"), "int").alias("round"),
                    F.col("d.team_key").alias("team_key"), F.col("d.player_key").alias("player_key"),
                    *[F.col(f"d.`{c}`").alias(c) for c in extra])


def scan_game_catalog(payloads: DataFrame) -> DataFrame:
    """Seasons of the sport's game resource; each game key from its latest-fetched response."""
    r = good_responses(payloads, "game", latest=False)
    g = r.select("fetched_at", "payload_id", F.explode("x.game").alias("g")).select(
        C.stripped("g.game_key").alias("game_key"), "fetched_at", "payload_id",
        F.struct(C.stripped("g.code").alias("code"), C.stripped("g.season").alias("season"),
                 C.stripped("g.name").alias("name")).alias("v"))
    g = g.where(F.col("game_key").isNotNull())
    latest = g.groupBy("game_key").agg(F.max_by("v", F.struct("fetched_at", "payload_id")).alias("v"))
    return latest.select("game_key", "v.code", "v.season", "v.name")


LEAGUE_TABLES = ("teams", "standings", "scores", "rosters", "draft")


def write_league_tables(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Parses stored responses into the teams, standings, scores, rosters and draft tables.

    Responses that are not good go to `quarantine` with their reason; each request keeps its
    latest good response; each league's scores stop at its first broken week. Tables are written
    as Parquet under `out_dir`; the result counts the rows written per league and table, for
    every league with a good response.
    """
    out_dir = out_dir.rstrip("/")
    classes = stored(classify_payloads(payloads), "response-classes")
    (payloads.join(classes.where(F.col("status") != "ok").select("payload_id", F.col("status").alias("reason")),
                   "payload_id")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    tables = {
        "teams": scan_teams(payloads),
        "standings": scan_standings(payloads),
        "scores": cut_broken_weeks(scan_matchups(payloads)).select(*SCORE_COLUMNS),
        "rosters": scan_rosters(payloads).select(*ROSTER_COLUMNS),
        "draft": scan_draft(payloads),
    }
    spark = payloads.sparkSession
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    counts = None
    for name in LEAGUE_TABLES:
        c = (spark.read.parquet(f"{out_dir}/{name}").groupBy("league_key").count()
             .select("league_key", F.lit(name).alias("table_name"), F.col("count").alias("rows")))
        counts = c if counts is None else counts.unionByName(c)
    leagues = (classes.where((F.col("status") == "ok") & F.col("league_key").isNotNull())
               .select("league_key").distinct()
               .select("league_key", F.explode(F.array(*[F.lit(n) for n in LEAGUE_TABLES])).alias("table_name")))
    return (leagues.join(counts, ["league_key", "table_name"], "left")
            .select("league_key", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
