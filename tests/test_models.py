"""Ratings, identity links and models against brute-force versions or held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from leaguelens import jobs
from tests.compare import assert_same_rows

LATEST = "SELECT DISTINCT * FROM {t} a WHERE pulled_at = (SELECT max(pulled_at) FROM {t} b WHERE b.league_key = a.league_key)"


def latest(duck, table):
    return duck.execute(LATEST.format(t=table)).df()


def test_elo_ratings(spark, dataset):
    root, duck = dataset
    s = latest(duck, "scores")
    want = []
    for lk, league in s.groupby("league_key"):
        r = {t: 1500.0 for t in pd.concat([league.team_1_key, league.team_2_key]).dropna()}
        g = {t: 0 for t in r}
        for _, week in sorted(league.groupby("week")):
            before = dict(r)
            for m in week.itertuples():
                a, b = m.team_1_key, m.team_2_key
                res = 0.5 if m.is_tied else 1.0 if m.winner_key == a else 0.0 if m.winner_key == b else None
                if res is None:
                    continue
                e = 1 / (1 + 10 ** ((before[b] - before[a]) / 400))
                r[a] += 20 * (res - e)
                r[b] -= 20 * (res - e)
                g[a] += 1
                g[b] += 1
        want += [(lk, t, r[t], g[t]) for t in r]
    assert_same_rows(jobs.elo_ratings(spark, root), pd.DataFrame(want, columns=["league_key", "team_key", "rating", "games"]))


def test_power_rank_scores_by_power_iteration(spark, dataset):
    root, duck = dataset
    s = latest(duck, "scores")
    s = s[~s.is_playoffs.astype(bool)]
    want = []
    for lk, league in s.groupby("league_key"):
        teams = sorted(set(league.team_1_key) | set(league.team_2_key))
        ix = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        out = np.zeros((n, n))
        for m in league.itertuples():
            if m.is_tied:
                continue
            if m.winner_key == m.team_1_key:
                out[ix[m.team_2_key], ix[m.team_1_key]] += 1
            elif m.winner_key == m.team_2_key:
                out[ix[m.team_1_key], ix[m.team_2_key]] += 1
        p = np.full(n, 1 / n)
        for _ in range(2000):
            nxt = np.full(n, 0.15 / n)
            for i in range(n):
                tot = out[i].sum()
                if tot == 0:
                    nxt += 0.85 * p[i] / n
                else:
                    nxt += 0.85 * p[i] * out[i] / tot
            p = nxt
        want += [(lk, t, p[ix[t]]) for t in teams]
    got = jobs.power_rank_scores(spark, root)
    assert_same_rows(got, pd.DataFrame(want, columns=["league_key", "team_key", "score"]))


def test_owner_identity_links_by_union_find(spark, dataset):
    root, duck = dataset
    st = latest(duck, "standings")
    parent = {t: t for t in st.team_key}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = list(st[["league_key", "team_key", "owner", "name"]].itertuples(index=False))
    for a in rows:
        for b in rows:
            if a.league_key == b.league_key or a.league_key.split(".l.")[-1] != b.league_key.split(".l.")[-1]:
                continue
            same_owner = (a.owner is not None and b.owner is not None and a.owner != "--hidden--"
                          and b.owner != "--hidden--" and a.owner.strip().lower() == b.owner.strip().lower())
            if same_owner or (a.name is not None and a.name == b.name):
                ra, rb = find(a.team_key), find(b.team_key)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    smallest = {t: min(members) for members in groups.values() for t in members}
    want = pd.DataFrame([(r.league_key, r.team_key, smallest[r.team_key]) for r in rows],
                        columns=["league_key", "team_key", "owner_id"]).drop_duplicates()
    assert_same_rows(jobs.owner_identity_links(spark, root), want)


def test_win_probability_beats_base_rate(spark, dataset):
    root, duck = dataset
    s = latest(duck, "scores")
    s = s[(~s.is_tied.astype(bool)) & ((s.winner_key == s.team_1_key) | (s.winner_key == s.team_2_key))]
    s = s.assign(label=(s.winner_key == s.team_1_key).astype(float), gid=s.league_key.str.split(".l.").str[0])
    train = s[s.gid.isin(["348", "359", "371", "380", "390"])]
    test = s[~s.gid.isin(["348", "359", "371", "380", "390"])]
    got = jobs.win_probability_model(spark, root).toPandas()
    assert len(got) == len(test)
    assert got.p_win.between(0, 1).all()
    j = test.merge(got, on=["league_key", "week", "matchup_pos"])
    rate = train.label.mean()

    def loss(p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return float(-np.mean(j.label * np.log(p) + (1 - j.label) * np.log(1 - p)))
    assert loss(j.p_win.to_numpy()) < loss(np.full(len(j), rate))


def test_points_forecast_beats_training_mean(spark, dataset):
    root, duck = dataset
    p = latest(duck, "player_stats")
    train_mean = p[p.week <= 9].points.mean()
    got = jobs.player_points_forecast(spark, root).toPandas()
    j = p[p.week >= 10].merge(got, on=["league_key", "player_key", "week"])
    assert len(j) == (p.week >= 10).sum()
    j = j.dropna(subset=["forecast"])
    assert np.mean(np.abs(j.forecast - j.points)) < np.mean(np.abs(train_mean - j.points))


def test_scoring_weights_match_least_squares(spark, dataset):
    root, duck = dataset
    p = latest(duck, "player_stats")
    cats = duck.execute("SELECT DISTINCT league_key, stat_id, name FROM stat_categories").df()
    names = {(r.league_key, r.stat_id): r.name for r in cats.itertuples()}
    want = []
    for lk, league in p.groupby("league_key"):
        rows, ys = [], []
        for r in league.itertuples():
            stats = list(r.stats)
            if not stats or any(s["value"] is None or (isinstance(s["value"], float) and math.isnan(s["value"])) for s in stats):
                continue
            vec = {}
            for s in stats:
                n = names.get((lk, s["stat_id"]))
                if n is not None:
                    vec[n] = vec.get(n, 0.0) + s["value"]
            if vec:
                rows.append(vec)
                ys.append(r.points)
        cols = sorted({n for v in rows for n in v})
        if not cols:
            continue
        x = np.array([[v.get(c, 0.0) for c in cols] for v in rows])
        w = np.linalg.lstsq(x, np.array(ys), rcond=None)[0]
        want += [(lk, c, float(wi)) for c, wi in zip(cols, w)]
    got = jobs.scoring_weights_fit(spark, root).toPandas()
    merged = pd.DataFrame(want, columns=["league_key", "stat_name", "weight"]).merge(
        got, on=["league_key", "stat_name"], suffixes=("_want", "_got"))
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged.weight_want, merged.weight_got, atol=1e-4)


def test_playoff_odds_are_probabilities(spark, dataset):
    root, _ = dataset
    got = jobs.playoff_odds_simulation(spark, root).toPandas()
    assert got.playoff_odds.between(0, 1).all()
    for _, g in got.groupby(["league_key", "pulled_at"]):
        assert g.playoff_odds.sum() == pytest.approx(round(g.playoff_odds.sum()), abs=1e-9)


def test_playoff_odds_of_leagues_still_in_season(spark, dataset):
    root, duck = dataset
    got = jobs.playoff_odds_simulation(spark, root).toPandas()
    polled = got[got.league_key == "914.l.3580246"]  # its latest pull is mid-season
    pulls = duck.execute("SELECT count(DISTINCT pulled_at) FROM scores WHERE league_key = '914.l.3580246'").fetchone()[0]
    assert len(polled) == 12 * pulls and polled.made_playoffs.isna().all()
    assert (polled.groupby("pulled_at").playoff_odds.sum() - 6).abs().max() < 1e-9
    scored = got[got.made_playoffs.notna()]
    if len(scored):  # odds tell more than the share of places does
        made = scored.made_playoffs.astype(float)
        assert ((scored.playoff_odds - made) ** 2).mean() < ((0.5 - made) ** 2).mean()
