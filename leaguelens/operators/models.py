"""Models over league data: matchup win probability, weekly points forecasts, scoring weights
recovered from stats, and playoff odds simulated from a mid-season pull."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.functions import columns as C
from leaguelens.functions.udf import python_parallelism, ship_by_value
from leaguelens.operators import games as G
from leaguelens.operators import players as P

ship_by_value(__name__)

# Seasons whose matchups train the win-probability model; later seasons are held out.
TRAIN_GAME_IDS = ("348", "359", "371", "380", "390")


def decided_matchups(scores: DataFrame) -> DataFrame:
    """Matchups not tied whose winner is one of the two sides, labelled 1.0 when side 1 won."""
    m = scores.where(~F.col("is_tied") & ((F.col("winner_key") == F.col("team_1_key"))
                                          | (F.col("winner_key") == F.col("team_2_key"))))
    m = m.where(F.col("team_1_proj").isNotNull() & F.col("team_2_proj").isNotNull())
    return m.withColumn("label", (F.col("winner_key") == F.col("team_1_key")).cast("double")).withColumn(
        "proj_diff", F.col("team_1_proj") - F.col("team_2_proj"))


def win_probability_model(scores: DataFrame, train_game_ids=TRAIN_GAME_IDS) -> DataFrame:
    """Chance that side 1 wins from both sides' projections: logistic regression on the
    projection difference, trained on the chosen seasons and applied to every other season."""
    m = decided_matchups(scores).withColumn("game_id", C.game_id_of_league("league_key"))
    features = VectorAssembler(inputCols=["proj_diff"], outputCol="features")
    train = features.transform(m.where(F.col("game_id").isin(list(train_game_ids))))
    test = features.transform(m.where(~F.col("game_id").isin(list(train_game_ids))))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=50).fit(train)
    scored = model.transform(test)
    return scored.select("league_key", "week", "matchup_pos",
                         vector_to_array("probability")[1].alias("p_win"))


def player_points_forecast(player_stats: DataFrame, first_week: int = 10,
                           prior_weights=(0.5, 1.0, 2.0, 4.0, 8.0)) -> DataFrame:
    """Forecast of every player-week from `first_week` on, from earlier weeks of the same league:
    the player's mean so far, shrunk toward the league's mean so far.

    The shrinkage weight is chosen on the training weeks (before `first_week`) by mean absolute
    error, evaluated for all candidates in one aggregate.
    """
    rows = player_stats.select("league_key", "player_key", "week", "points").where(F.col("points").isNotNull())
    per_week = rows.groupBy("league_key", "week").agg(F.sum("points").alias("_s"), F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("league_key").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_week.select("league_key", "week",
                            (F.sum("_s").over(before) / F.sum("_c").over(before)).alias("league_mean"))
    hist = Window.partitionBy("league_key", "player_key").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    feats = (rows.withColumn("h_sum", F.coalesce(F.sum("points").over(hist), F.lit(0.0)))
             .withColumn("h_n", F.count("points").over(hist))
             .join(prior, ["league_key", "week"]))

    def blend(k: float):
        return F.when(F.col("league_mean").isNull() & (F.col("h_n") == 0), F.lit(None)).otherwise(
            (F.col("h_sum") + F.lit(k) * F.coalesce("league_mean", F.lit(0.0)))
            / (F.col("h_n") + F.when(F.col("league_mean").isNull(), 0.0).otherwise(F.lit(k))))

    train = feats.where((F.col("week") < first_week) & F.col("league_mean").isNotNull())
    errors = train.agg(*[F.avg(F.abs(blend(k) - F.col("points"))).alias(f"k{i}")
                         for i, k in enumerate(prior_weights)]).first()
    scored = [(errors[f"k{i}"], k) for i, k in enumerate(prior_weights) if errors[f"k{i}"] is not None]
    best = min(scored)[1] if scored else prior_weights[0]
    out = feats.where(F.col("week") >= first_week)
    return out.select("league_key", "player_key", "week", blend(best).alias("forecast"))


FIT_SCHEMA = T.StructType([
    T.StructField("league_key", T.StringType()), T.StructField("k", T.IntegerType()),
    T.StructField("xtx", T.ArrayType(T.DoubleType())), T.StructField("xty", T.ArrayType(T.DoubleType())),
    T.StructField("seen", T.ArrayType(T.LongType())),
])

WEIGHT_SCHEMA = T.StructType([
    T.StructField("league_key", T.StringType()), T.StructField("i", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])


def _normal_equations(batches):
    """X'X, X'y and the entries seen of each stat, per league. Rows come sorted by league, so one
    league's sums are held at a time."""
    def total(league, sums):
        return pd.DataFrame({"league_key": [league], "k": [len(sums[1])], "xtx": [sums[0].ravel()], "xty": [sums[1]], "seen": [sums[2]]})

    league, sums = None, None
    for pdf in batches:
        for lk, g in pdf.groupby("league_key", sort=False):
            k = int(g["k"].iat[0])
            row = np.repeat(np.arange(len(g)), [len(i) for i in g["stat"]])
            stat = np.concatenate(g["stat"].to_numpy()).astype(np.int64)
            x, y = np.zeros((len(g), k)), g["points"].to_numpy(dtype=float)
            np.add.at(x, (row, stat), np.concatenate(g["value"].to_numpy()).astype(float))
            part = [x.T @ x, x.T @ y, np.bincount(stat, minlength=k)]
            if lk == league:
                sums = [a + b for a, b in zip(sums, part)]
                continue
            if league is not None:
                yield total(league, sums)
            league, sums = lk, part
    if league is not None:
        yield total(league, sums)


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Weights of the stats that were seen."""
    k = int(pdf["k"].iat[0])
    xtx = np.sum([np.asarray(a).reshape(k, k) for a in pdf["xtx"]], axis=0)
    xty = np.sum([np.asarray(a) for a in pdf["xty"]], axis=0)
    seen = np.flatnonzero(np.sum([np.asarray(a) for a in pdf["seen"]], axis=0))
    w = np.linalg.pinv(xtx[np.ix_(seen, seen)], rcond=1e-10, hermitian=True) @ xty[seen]
    return pd.DataFrame({"league_key": pdf["league_key"].iat[0], "i": seen.astype("int32"), "weight": w})


# Parts that a league's players are dealt to, each with sums of its own, so that a large league is shared.
LEAGUE_PARTS = 4


def scoring_weights_fit(player_stats: DataFrame, stat_categories: DataFrame) -> DataFrame:
    """Each league's points per unit of every named stat: the minimum-norm least-squares fit of
    points on the stat values, without intercept.

    A row's stats are looked up in its league's names, so they are never listed as rows of their
    own. Tasks sum X'X and X'y over a part of a league, the parts are added up, and each league's
    small system (one equation per stat name) is solved with a pseudo-inverse.
    """
    names = P.names_by_stat_id(stat_categories.where(F.col("name").isNotNull())).withColumn(
        "stat_names", F.array_sort(F.array_distinct(F.flatten(F.map_values("_names"))["name"])))
    places = names.select("league_key", F.size("stat_names").alias("k"), F.transform_values(
        "_names", lambda _, named: F.transform(named, lambda n: F.array_position("stat_names", n["name"]) - 1)).alias("places"))
    rows = player_stats.where((F.size("stats") > 0) & F.forall("stats", lambda s: s["value"].isNotNull()))
    entries = F.flatten(F.transform("stats", lambda s: F.transform(
        F.coalesce(F.try_element_at("places", s["stat_id"]), F.array().cast("array<bigint>")),
        lambda i: F.struct(i.alias("stat"), s["value"].alias("value")))))
    dealt = rows.join(places, "league_key").select("league_key", "player_key", "points", "k", entries.alias("e")).where(
        F.size("e") > 0).select("league_key", "points", "k", "e.stat", "e.value", F.pmod(F.hash("player_key"), F.lit(LEAGUE_PARTS)).alias("part"))
    dealt = dealt.repartition(python_parallelism(dealt.sparkSession), "league_key", "part").sortWithinPartitions("league_key", "part")
    sums = dealt.drop("part").mapInPandas(_normal_equations, schema=FIT_SCHEMA)
    weights = sums.groupBy("league_key").applyInPandas(_solve, schema=WEIGHT_SCHEMA)
    index = names.select("league_key", F.posexplode("stat_names").alias("i", "stat_name"))
    return weights.join(index, ["league_key", "i"]).select("league_key", "stat_name", "weight")


ODDS_SCHEMA = T.StructType([
    T.StructField("league_key", T.StringType()), T.StructField("pulled_at", T.TimestampType()),
    T.StructField("team_key", T.StringType()), T.StructField("wins", T.DoubleType()),
    T.StructField("playoff_odds", T.DoubleType()), T.StructField("made_playoffs", T.BooleanType()),
])


def _simulate(pdf: pd.DataFrame, places: int, sims: int, seed: int) -> pd.DataFrame:
    played = pdf[pdf["kind"] == "played"]
    left = pdf[pdf["kind"] == "left"].sort_values(["team_key", "opp_key"])
    teams = sorted(set(played["team_key"].dropna()) | set(left["team_key"].dropna()) | set(left["opp_key"].dropna()))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    wins = np.zeros(n)
    pts = np.zeros(n)
    for t, w, a in zip(played["team_key"], played["win"], played["act"]):
        wins[idx[t]] += w
        pts[idx[t]] += a
    stats = played.groupby("team_key")["act"].agg(["mean", "std", "count"])
    spread = float(np.nanmean(stats["std"])) if len(stats) else 20.0
    spread = spread if np.isfinite(spread) and spread > 0 else 20.0
    overall = float(played["act"].mean()) if len(played) else 100.0
    mean = np.array([stats["mean"].get(t, overall) for t in teams])
    rng = np.random.default_rng(seed)
    total_w = np.tile(wins, (sims, 1))
    total_p = np.tile(pts, (sims, 1))
    for a, b in zip(left["team_key"], left["opp_key"]):
        ia, ib = idx[a], idx[b]
        sa = rng.normal(mean[ia], spread, sims)
        sb = rng.normal(mean[ib], spread, sims)
        total_w[:, ia] += (sa > sb) + 0.5 * (sa == sb)
        total_w[:, ib] += (sb > sa) + 0.5 * (sa == sb)
        total_p[:, ia] += sa
        total_p[:, ib] += sb
    # Rank by wins, then points for, as standings do.
    order = np.lexsort(np.stack([-total_p, -total_w]), axis=-1)
    made = np.zeros((sims, n), dtype=bool)
    np.put_along_axis(made, order[:, :places], True, axis=1)
    final = dict(zip(pdf.loc[pdf["kind"] == "seed", "team_key"], pdf.loc[pdf["kind"] == "seed", "made"]))
    return pd.DataFrame({
        "league_key": pdf["league_key"].iat[0], "pulled_at": pdf["pulled_at"].iat[0], "team_key": teams,
        "wins": wins, "playoff_odds": made.mean(axis=0),
        "made_playoffs": [bool(final[t]) if t in final and final[t] is not None else None for t in teams]})


def playoff_odds_simulation(scores: DataFrame, standings: DataFrame, schedule: DataFrame, places: int = 6,
                            sims: int = 2000, seed: int = 11) -> DataFrame:
    """Each team's chance of making the playoffs, from every mid-season pull of a league.

    A pull is mid-season if it leaves games of the league's `schedule` open. Games that are over count as they were; one without a winner is over if the
    pull has a later week, and goes by points. The other scheduled games are simulated with each
    team's scoring so far. The best `places` teams make the playoffs. `made_playoffs` is the actual
    outcome, null until a later pull of the standings has seeds.
    """
    scores, pull = scores.dropDuplicates(), ["league_key", "pulled_at"]
    games = schedule.where(F.col("team_1_key").isNotNull() & F.col("team_2_key").isNotNull()).select(
        "league_key", "week", "team_1_key", "team_2_key").dropDuplicates()
    last = games.groupBy("league_key").agg(F.max("week").alias("last_week"))
    pulls = scores.groupBy(*pull).agg(F.max("week").alias("through")).join(last, "league_key").where(
        F.col("through") <= F.col("last_week")).select(*pull, "through")
    over = F.col("is_tied") | F.col("winner_key").isNotNull() | (F.col("week") < F.col("through"))
    win = F.when(F.col("is_tied") | F.col("winner_key").isNull() & (F.col("act") == F.col("opp_act")), 0.5).when(
        F.coalesce(F.col("team_key") == F.col("winner_key"), F.col("act") > F.col("opp_act")), 1.0).otherwise(0.0)
    done = (G.sides(G.regular_season(scores).join(pulls, pull).where(over), keep=(*pull, "week", "is_tied", "winner_key"))
            .where(F.col("act").isNotNull() & F.col("opp_act").isNotNull())
            .select(*pull, "week", "team_key", "act", win.alias("win")))
    left = games.join(pulls.select(*pull), "league_key").join(
        done.select(*pull, "week", F.col("team_key").alias("team_1_key")), [*pull, "week", "team_1_key"], "left_anti")
    mid = left.select(*pull).distinct()

    seeded = standings.where(F.col("playoff_seed").isNotNull()).groupBy("league_key").agg(F.max("pulled_at").alias("pulled_at"))
    outcome = standings.join(seeded, pull, "left_semi").select(
        "league_key", F.col("pulled_at").alias("final_at"), "team_key", F.col("playoff_seed").isNotNull().alias("made")).dropDuplicates()
    seeds = mid.join(outcome, "league_key").where(F.col("final_at") > F.col("pulled_at"))

    none = lambda kind: F.lit(None).cast(kind)
    rows = done.join(mid, pull, "left_semi").select(
        *pull, F.lit("played").alias("kind"), "team_key", none("string").alias("opp_key"), "act", "win", none("boolean").alias("made"))
    rows = rows.unionByName(left.select(
        *pull, F.lit("left").alias("kind"), F.col("team_1_key").alias("team_key"), F.col("team_2_key").alias("opp_key"),
        none("double").alias("act"), none("double").alias("win"), none("boolean").alias("made")))
    rows = rows.unionByName(seeds.select(
        *pull, F.lit("seed").alias("kind"), "team_key", none("string").alias("opp_key"),
        none("double").alias("act"), none("double").alias("win"), "made"))
    rows = rows.repartition(python_parallelism(rows.sparkSession), *pull)
    return rows.groupBy(*pull).applyInPandas(lambda pdf: _simulate(pdf, places, sims, seed), schema=ODDS_SCHEMA)
