"""Payload scans checked against a brute-force Python reading of the same stored responses.

The brute-force reading parses each body with xml.etree in the test process, which is fine for
the few hundred responses of the small test folders, and applies the rules directly.
"""

import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leaguelens import jobs
from leaguelens.sources.payloads import scan_draft
from leaguelens.sources.refetch import refetch_plan
from leaguelens.sources.xml import CONTAINERS
from tests.compare import assert_same_rows

DECIMAL = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$")


def local(tag):
    return tag.rsplit("}", 1)[-1]


def strip_ns(el):
    for e in el.iter():
        e.tag = local(e.tag)
    return el


def parse(body):
    try:
        return strip_ns(ET.fromstring(body))
    except ET.ParseError:
        return None


def text(el, path):
    if el is None:
        return None
    node = el.find(path)
    if node is None:
        return None
    return node.text or ""


def num(t, kind=float):
    if t is None:
        return None
    t = t.strip()
    if t == "":
        return None
    try:
        return kind(t) if kind is float else int(t)
    except ValueError:
        try:
            return kind(float(t)) if kind is float else None
        except ValueError:
            return None


def status_of(row, root):
    if row.http_status == 999:
        return "rate_limited"
    if row.http_status != 200:
        return "http_error"
    if root is None:
        return "malformed"
    if root.tag != "fantasy_content":
        return "error_document"
    if root.find(CONTAINERS[row.resource].replace(".", "/")) is None:
        return "wrong_container"
    return "ok"


@pytest.fixture(scope="module")
def responses(dataset):
    root, _ = dataset
    pdf = pd.read_parquet(f"{root}/payloads.parquet")
    rows = []
    for r in pdf.itertuples(index=False):
        doc = parse(r.payload) if r.payload else None
        rows.append((r, doc, status_of(r, doc)))
    return root, rows


def latest_good(rows, resource):
    best = {}
    for r, doc, st in rows:
        if r.resource != resource or st != "ok":
            continue
        key = tuple(None if pd.isna(v) else v for v in (r.league_key, r.resource, r.week, r.team_key, r.chunk))
        cand = (r.fetched_at, r.payload_id)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, r, doc)
    return [(r, doc) for _, r, doc in best.values()]


def week_of(r):
    return None if pd.isna(r.week) else int(r.week)


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def test_validate_payloads(spark, responses):
    root, rows = responses
    want = frame([(r.payload_id, r.league_key, r.resource, st) for r, _, st in rows],
                 ["payload_id", "league_key", "resource", "status"])
    assert_same_rows(jobs.validate_payloads(spark, root), want)


def test_scan_xml_payloads(spark, responses):
    root, rows = responses
    out = []
    for r, doc, _ in rows:
        wf = doc is not None
        ns = None
        if wf:
            start = re.search(r"<(?!\?|!)[^>]*>", r.payload).group(0)
            ns = bool(re.search(r"\sxmlns\s*=", start))
        out.append((r.payload_id, r.resource, wf, doc.tag if wf else None, ns))
    want = frame(out, ["payload_id", "resource", "well_formed", "root", "has_namespace"])
    assert_same_rows(jobs.scan_xml_payloads(spark, root), want)


def test_latest_payloads(spark, responses):
    root, rows = responses
    out = []
    for res in CONTAINERS:
        for r, _ in latest_good(rows, res):
            out.append((r.payload_id, r.league_key, r.resource, r.week, r.team_key, r.chunk, r.fetched_at))
    want = frame(out, ["payload_id", "league_key", "resource", "week", "team_key", "chunk", "fetched_at"])
    want["week"] = want["week"].astype("Int32")
    want["chunk"] = want["chunk"].astype("Int32")
    assert_same_rows(jobs.latest_payloads(spark, root), want)


def test_scan_teams_and_standings(spark, responses):
    root, rows = responses
    teams, standings = [], []
    for r, doc in latest_good(rows, "teams"):
        for t in doc.findall("league/teams/team"):
            teams.append((r.league_key, text(t, "team_key"), text(t, "name")))
    for r, doc in latest_good(rows, "standings"):
        for t in doc.findall("league/standings/teams/team"):
            m = t.find("managers/manager")
            standings.append((
                r.league_key, text(t, "team_key"), text(t, "name"), text(m, "nickname") if m is not None else None,
                num(text(t, "number_of_trades"), int), num(text(t, "number_of_moves"), int), text(t, "draft_grade"),
                num(text(t, "team_standings/points_for")), num(text(t, "team_standings/points_against")),
                num(text(t, "team_standings/outcome_totals/percentage")),
                num(text(t, "team_standings/rank"), int), num(text(t, "team_standings/playoff_seed"), int)))
    assert_same_rows(jobs.scan_teams(spark, root), frame(teams, ["league_key", "team_key", "team_name"]))
    assert_same_rows(jobs.scan_standings(spark, root), frame(standings, [
        "league_key", "team_key", "name", "owner", "trades", "moves", "draft_grade", "points_for",
        "points_against", "percentage", "rank", "playoff_seed"]))


def _flag(t):
    return {"1": True, "0": False}.get(t)


def test_scan_scores(spark, responses):
    root, rows = responses
    out = []
    for r, doc in latest_good(rows, "scoreboard"):
        for pos, m in enumerate(doc.findall("league/scoreboard/matchups/matchup")):
            teams = m.findall("teams/team")
            side = []
            for n in (0, 1):
                t = teams[n] if len(teams) > n else None
                side += [text(t, "team_key"), text(t, "name"), num(text(t, "team_projected_points/total")),
                         num(text(t, "team_points/total"))]
            out.append((r.league_key, week_of(r), pos, _flag(text(m, "is_playoffs")), _flag(text(m, "is_consolation")),
                        _flag(text(m, "is_tied")), text(m, "winner_team_key"), *side))
    cols = ["league_key", "week", "matchup_pos", "is_playoffs", "is_consolation", "is_tied", "winner_key",
            "team_1_key", "team_1_name", "team_1_proj", "team_1_act", "team_2_key", "team_2_name", "team_2_proj",
            "team_2_act"]
    assert_same_rows(jobs.scan_scores(spark, root), frame(out, cols))


def test_scan_rosters(spark, responses):
    root, rows = responses
    out = []
    for r, doc in latest_good(rows, "roster"):
        team = doc.find("team")
        for p in team.findall("roster/players/player"):
            elig = [e.text or "" for e in p.findall("eligible_positions/position")]
            bye = text(p, "bye_weeks/week")
            wk = week_of(r)
            out.append((r.league_key, wk, text(team, "name"), text(team, "team_key"), text(p, "name/full"),
                        text(p, "player_key"), text(p, "editorial_team_full_name"),
                        text(p, "selected_position/position"), elig, wk is not None and bye == str(wk)))
    cols = ["league_key", "week", "manager", "manager_key", "player_name", "player_key", "team_name", "pos",
            "eligible_pos", "bye_week"]
    assert_same_rows(jobs.scan_rosters(spark, root), frame(out, cols))


def test_scan_player_stats_and_casts(spark, responses):
    root, rows = responses
    out, casts = [], []
    for r, doc in latest_good(rows, "players"):
        for p in doc.findall("league/players/player"):
            base = (r.league_key, week_of(r), text(p, "player_key"), text(p, "name/full"),
                    num(text(p, "player_points/total")))
            stats = p.findall("player_stats/stats/stat")
            if not stats:
                out.append((*base, None, None, None))
            for i, s in enumerate(stats):
                v = text(s, "value")
                out.append((*base, i, text(s, "stat_id"), v))
                is_num = v is not None and bool(DECIMAL.match(v))
                casts.append((r.league_key, week_of(r), text(p, "player_key"), i, v,
                              float(v.strip()) if is_num else None, is_num or v == ""))
    cols = ["league_key", "week", "player_key", "player_name", "points", "stat_pos", "stat_id", "value"]
    want = frame(out, cols)
    want["stat_pos"] = want["stat_pos"].astype("Int32")
    assert_same_rows(jobs.scan_player_stats(spark, root), want)
    assert_same_rows(jobs.fn_numeric_casts(spark, root), frame(casts, [
        "league_key", "week", "player_key", "stat_pos", "value", "num", "ok"]))


def test_quarantine_bad_stats(spark, responses):
    root, rows = responses
    out = []
    for r, doc, _ in rows:
        if r.resource != "players" or r.http_status != 200 or doc is None:
            continue
        for p in doc.findall(".//players/player"):
            for s in p.findall("player_stats/stats/stat"):
                v = text(s, "value")
                if v is not None and not DECIMAL.match(v):
                    out.append((r.payload_id, r.league_key, r.week, text(p, "player_key"), text(s, "stat_id"), v))
    want = frame(out, ["payload_id", "league_key", "week", "player_key", "stat_id", "value"])
    want["week"] = want["week"].astype("Int32")
    assert_same_rows(jobs.quarantine_bad_stats(spark, root), want)


def test_scan_draft_settings_and_games(spark, responses):
    root, rows = responses
    draft = [(r.league_key, num(text(d, "pick"), int), num(text(d, "round"), int), text(d, "team_key"),
              text(d, "player_key"))
             for r, doc in latest_good(rows, "draftresults") for d in doc.findall("league/draft_results/draft_result")]
    cats = [(r.league_key, text(s, "stat_id"), text(s, "name"))
            for r, doc in latest_good(rows, "settings") for s in doc.findall("league/settings/stat_categories/stats/stat")]
    games = {}
    for r, doc, st in rows:
        if r.resource == "game" and st == "ok":
            for g in doc.findall("game"):
                key = (text(g, "game_key") or "").strip()
                cand = (r.fetched_at, r.payload_id)
                vals = tuple((text(g, c) or "").strip() if text(g, c) is not None else None
                             for c in ("code", "season", "name"))
                if key not in games or cand > games[key][0]:
                    games[key] = (cand, vals)
    assert_same_rows(jobs.scan_draft(spark, root), frame(draft, ["league_key", "pick", "round", "team_key", "player_key"]))
    assert_same_rows(jobs.scan_stat_categories(spark, root), frame(cats, ["league_key", "stat_id", "name"]))
    assert_same_rows(jobs.scan_game_catalog(spark, root),
                     frame([(k, *v) for k, (_, v) in games.items()], ["game_key", "code", "season", "name"]))


def test_parse_league_tables_cuts_broken_weeks(spark, responses, tmp_path):
    root, rows = responses
    good_weeks = {}
    for r, doc in latest_good(rows, "scoreboard"):
        ms = doc.findall("league/scoreboard/matchups/matchup")
        ok = bool(ms)
        for m in ms:
            teams = m.findall("teams/team")
            ok &= all(m.find(x) is not None for x in ("is_playoffs", "is_consolation", "is_tied", "winner_team_key"))
            ok &= len(teams) >= 2 and all(t.find(x) is not None for t in teams[:2]
                                          for x in ("team_key", "name", "team_points/total", "team_projected_points/total"))
        good_weeks.setdefault(r.league_key, {})[week_of(r)] = (ok, len(ms))
    expected = {}
    for lk, weeks in good_weeks.items():
        w, n = 1, 0
        while w in weeks and weeks[w][0]:
            n += weeks[w][1]
            w += 1
        expected[lk] = n
    counts = jobs.parse_league_tables(spark, root, str(tmp_path / "tables")).where(F.col("table_name") == "scores")
    got = {r.league_key: r.rows for r in counts.collect()}
    for lk, n in expected.items():
        assert got.get(lk, 0) == n, (lk, got.get(lk), n)


def test_validate_payloads_writes_quarantine(spark, responses, tmp_path):
    root, rows = responses
    target = str(tmp_path / "quarantine")
    classes = jobs.validate_payloads(spark, root, quarantine_dir=target)
    bad = {r.payload_id: st for r, _, st in rows if st != "ok"}
    written = {r.payload_id: r.reason for r in spark.read.parquet(target).select("payload_id", "reason").collect()}
    assert written == bad
    assert classes.where(F.col("status") != "ok").count() == len(bad)


def complete(matchup):
    """Whether a matchup element has every value of a stored score."""
    teams = matchup.findall("teams/team")[:2]
    leaves = [text(matchup, p) for p in ("is_playoffs", "is_consolation", "is_tied", "winner_team_key")]
    leaves += [text(t, p) for t in teams for p in ("team_key", "name", "team_points/total", "team_projected_points/total")]
    return len(teams) == 2 and None not in leaves


@pytest.mark.parametrize("lost", [1, 3])
def test_refetch_plan(spark, responses, lost):
    """Over all responses, and over those left when every third one is lost."""
    root, rows = responses
    rows = [x for x in rows if lost == 1 or x[0].payload_id % lost]
    good = [(r, doc) for r, doc, st in rows if st == "ok" and r.league_key]
    have = set()
    for r, doc in good:
        matchups = doc.findall("league/scoreboard/matchups/matchup")
        if r.resource != "scoreboard" or matchups and all(map(complete, matchups)):
            have.add((r.league_key, r.resource, week_of(r), r.team_key if r.resource == "roster" else None))
    want = []
    for league in {r.league_key for r, _, _ in rows if r.league_key}:
        own = [(r, doc) for r, doc in good if r.league_key == league]
        keys = lambda resource, path, week=None: {e.text for r, doc in own if r.resource == resource and week in (None, week_of(r)) for e in doc.findall(path)}
        want += [(league, x, None, None, None, None) for x in ("teams", "standings", "settings", "draftresults") if (league, x, None, None) not in have]
        for week in range(1, max((week_of(r) or 0 for r, _, _ in rows if r.league_key == league)) + 1):
            if (league, "scoreboard", week, None) not in have:
                want.append((league, "scoreboard", week, None, None, None))
            want += [(league, "roster", week, t, None, None) for t in keys("teams", "league/teams/team/team_key") if (league, "roster", week, t) not in have]
            lacking = sorted(keys("roster", "team/roster/players/player/player_key") - keys("players", "league/players/player/player_key", week))
            want += [(league, "players", week, None, i // 24, lacking[i:i + 24]) for i in range(0, len(lacking), 24)]
    payloads = spark.read.parquet(f"{root}/payloads.parquet").where(F.lit(lost == 1) | (F.col("payload_id") % lost != 0))
    got = [tuple(r) for r in refetch_plan(payloads).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and (lost == 1 or any(r[1] == "players" for r in want))


def test_draft_reads_further_fields(spark):
    pick = "<draft_result><pick>1</pick><round>1</round><team_key>t</team_key><player_key>p</player_key><cost>7</cost></draft_result>"
    body = f"<fantasy_content><league><draft_results>{pick}</draft_results></league></fantasy_content>"  # made up
    rows = spark.createDataFrame([(1, "l", "draftresults", None, None, None, None, 200, body)], (
        "payload_id long, league_key string, resource string, week int, team_key string, chunk int, fetched_at timestamp, http_status int, payload string"))
    assert [tuple(r) for r in scan_draft(rows, ["cost"]).collect()] == [("l", 1, 1, "t", "p", "7")]
