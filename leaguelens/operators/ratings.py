"""Team ratings and owner identity: Elo, link-analysis power scores, and owner links across
the seasons of renewed leagues.

Elo and PageRank are solved per league, where a league's season is a few dozen teams-weeks;
owner links are connected components found by label propagation over DataFrames.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.functions import columns as C
from leaguelens.functions.udf import python_parallelism, ship_by_value
from leaguelens.operators import games as G
from leaguelens.session import checkpoint_root

ship_by_value(__name__)

ELO_SCHEMA = T.StructType([
    T.StructField("league_key", T.StringType()), T.StructField("team_key", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("games", T.LongType()),
])


def elo_updates(matchups: pd.DataFrame, start: float = 1500.0, k: float = 20.0) -> dict[str, tuple[float, int]]:
    """Final rating and games used per team, weeks in order, each week rated with the ratings
    from before it."""
    ratings: dict[str, float] = {}
    games: dict[str, int] = {}
    for t in pd.concat([matchups["team_1_key"], matchups["team_2_key"]]).dropna():
        ratings.setdefault(t, start)
        games.setdefault(t, 0)
    for _, week in matchups.sort_values("week").groupby("week", sort=True):
        delta: dict[str, float] = {}
        for a, b, tied, winner in zip(week["team_1_key"], week["team_2_key"], week["is_tied"], week["winner_key"]):
            if a is None or b is None:
                continue
            if tied:
                s = 0.5
            elif winner is not None and winner == a:
                s = 1.0
            elif winner is not None and winner == b:
                s = 0.0
            else:
                continue
            e = 1.0 / (1.0 + 10.0 ** ((ratings[b] - ratings[a]) / 400.0))
            delta[a] = delta.get(a, 0.0) + k * (s - e)
            delta[b] = delta.get(b, 0.0) - k * (s - e)
            games[a] += 1
            games[b] += 1
        for t, d in delta.items():
            ratings[t] += d
    return {t: (ratings[t], games[t]) for t in ratings}


def _elo_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    out = elo_updates(pdf)
    lk = pdf["league_key"].iat[0]
    return pd.DataFrame([(lk, t, r, g) for t, (r, g) in out.items()],
                        columns=["league_key", "team_key", "rating", "games"])


def elo_ratings(scores: DataFrame) -> DataFrame:
    """Team ratings updated week by week from matchup results (start 1500, K = 20)."""
    cols = scores.select("league_key", "week", "team_1_key", "team_2_key", "is_tied", "winner_key")
    cols = cols.repartition(python_parallelism(cols.sparkSession), "league_key")
    return cols.groupBy("league_key").applyInPandas(_elo_group, schema=ELO_SCHEMA)


RANK_SCHEMA = T.StructType([
    T.StructField("league_key", T.StringType()), T.StructField("team_key", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def pagerank(nodes: list[str], edges: list[tuple[str, str, float]], damping: float = 0.85) -> dict[str, float]:
    """Stationary PageRank; a node without out-edges spreads its score evenly over all nodes."""
    n = len(nodes)
    index = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((n, n))
    for src, dst, weight in edges:
        w[index[dst], index[src]] += weight
    out = w.sum(axis=0)
    m = np.where(out > 0, w / np.where(out > 0, out, 1.0), 1.0 / n)
    a = np.eye(n) - damping * m
    rank = np.linalg.solve(a, np.full(n, (1.0 - damping) / n))
    rank = rank / rank.sum()
    return {v: float(rank[i]) for v, i in index.items()}


def _rank_group(pdf: pd.DataFrame) -> pd.DataFrame:
    lk = pdf["league_key"].iat[0]
    nodes = sorted(set(pdf.loc[pdf["kind"] == "node", "src"]))
    edges = [(s, d, float(w)) for s, d, w in
             pdf.loc[pdf["kind"] == "edge", ["src", "dst", "weight"]].itertuples(index=False)]
    scores = pagerank(nodes, edges)
    return pd.DataFrame([(lk, t, s) for t, s in scores.items()], columns=["league_key", "team_key", "score"])


def power_rank_scores(scores: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over regular-season wins, each win an edge from loser to winner.

    The edge list is aggregated in Spark first, so each league's group is its teams and
    distinct win pairs.
    """
    reg = G.regular_season(scores)
    sides = G.sides(reg, keep=("league_key", "is_tied", "winner_key"))
    nodes = (sides.where(F.col("team_key").isNotNull()).select("league_key", F.col("team_key").alias("src"))
             .distinct().select("league_key", F.lit("node").alias("kind"), "src",
                                F.lit(None).cast("string").alias("dst"), F.lit(None).cast("double").alias("weight")))
    wins = sides.where(~F.col("is_tied") & (F.col("team_key") == F.col("winner_key")) & F.col("opp_key").isNotNull())
    edges = (wins.groupBy("league_key", F.col("opp_key").alias("src"), F.col("team_key").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight"))
             .select("league_key", F.lit("edge").alias("kind"), "src", "dst", "weight"))
    graph = nodes.unionByName(edges)
    graph = graph.repartition(python_parallelism(graph.sparkSession), "league_key")
    return graph.groupBy("league_key").applyInPandas(_rank_group, schema=RANK_SCHEMA)


def _identity_keys(standings: DataFrame) -> DataFrame:
    """Bipartite edges from each team-season to the identities it can be linked by: its owner
    (case and surrounding space ignored, hidden owners excluded) and its exact team name, both
    scoped to the renewed league. A key links only if it spans two or more seasons."""
    nodes = standings.select("league_key", "team_key", "owner", "name").withColumn(
        "league_id", C.league_id_of_league("league_key"))
    owner = F.lower(F.regexp_replace(F.col("owner"), r"^\s+|\s+$", ""))
    by_owner = (nodes.where(F.col("owner").isNotNull() & (F.col("owner") != "--hidden--"))
                .select("league_id", "league_key", "team_key", F.concat(F.lit("o:"), owner).alias("ident")))
    by_name = nodes.where(F.col("name").isNotNull()).select(
        "league_id", "league_key", "team_key", F.concat(F.lit("n:"), F.col("name")).alias("ident"))
    keys = by_owner.unionByName(by_name)
    spanning = (keys.groupBy("league_id", "ident").agg(F.countDistinct("league_key").alias("_seasons"))
                .where(F.col("_seasons") >= 2).drop("_seasons"))
    return keys.join(spanning, ["league_id", "ident"], "left_semi").select("league_id", "ident", "team_key")


def owner_identity_links(standings: DataFrame) -> DataFrame:
    """Team-seasons of renewed leagues linked into owners; owner_id is the smallest team_key of
    each connected component.

    Two team-seasons of different seasons link when they share an owner or a team name. Within
    an identity that spans two seasons every member is connected (any two members of one season
    meet through a member of another), so the graph is kept as member-to-identity edges rather
    than all pairs. Labels propagate by alternating minimum aggregates until none changes; each
    round is checkpointed so the plan does not grow.
    """
    checkpoint_root(standings.sparkSession)
    nodes = standings.select("league_key", "team_key").distinct()
    edges = _identity_keys(standings).checkpoint()
    labels = nodes.select("team_key", F.col("team_key").alias("label"))
    while True:
        ident_label = (edges.join(labels, "team_key").groupBy("league_id", "ident")
                       .agg(F.min("label").alias("label")))
        pushed = edges.join(ident_label, ["league_id", "ident"]).select("team_key", "label")
        new = (labels.unionByName(pushed).groupBy("team_key").agg(F.min("label").alias("label"))).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "team_key").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return nodes.join(labels, "team_key").select("league_key", "team_key", F.col("label").alias("owner_id"))
