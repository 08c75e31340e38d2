"""Player and draft reports: stat names, draft joins, season totals, leaders and quantiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import columns as C


def stat_entries(player_stats: DataFrame) -> DataFrame:
    """One row per element of `stats`, with its position from 0; players without stats drop out."""
    return player_stats.select("league_key", "player_key", "week",
                               F.posexplode("stats").alias("stat_pos", "stat"))\
        .select("league_key", "player_key", "week", "stat_pos",
                F.col("stat.stat_id").alias("stat_id"), F.col("stat.value").alias("value"))


def names_by_stat_id(stat_categories: DataFrame) -> DataFrame:
    """Per league, `_names`: a map from each stat id to the names it has, usually one."""
    ids = stat_categories.where(F.col("stat_id").isNotNull()).groupBy("league_key", "stat_id").agg(
        F.collect_list(F.struct("name")).alias("names"))
    return ids.groupBy("league_key").agg(F.map_from_entries(F.collect_list(F.struct("stat_id", "names"))).alias("_names"))


def join_stat_names(player_stats: DataFrame, stat_categories: DataFrame) -> DataFrame:
    """Names each stat value; ids the league does not know keep a NULL name.

    A player-week meets its league's names before its stats are listed, so single stats are never
    shuffled or sorted.
    """
    rows = player_stats.join(names_by_stat_id(stat_categories), "league_key", "left").select(
        "league_key", "player_key", "week", "_names", F.posexplode("stats").alias("stat_pos", "stat"))
    return rows.select("league_key", "player_key", "week", "stat_pos", "stat",
                       F.explode_outer(F.try_element_at("_names", F.col("stat.stat_id"))).alias("named")).select(
        "league_key", "player_key", "week", "stat_pos", "stat.stat_id", "named.name", "stat.value")


def unknown_stat_ids(player_stats: DataFrame, stat_categories: DataFrame) -> DataFrame:
    """Stat ids in player stats that the league's settings do not name, with their entry counts."""
    names = stat_categories.select("league_key", "stat_id")
    return (stat_entries(player_stats).join(names, ["league_key", "stat_id"], "left_anti")
            .groupBy("league_key", "stat_id").agg(F.count(F.lit(1)).alias("entries")))


def named_stat_values(player_stats: DataFrame, stat_categories: DataFrame) -> DataFrame:
    """Known, non-NULL stat values under their names; ids sharing a name stay separate rows."""
    rows = player_stats.join(names_by_stat_id(stat_categories), "league_key").select(
        "league_key", "player_key", "week", "_names", F.explode("stats").alias("stat")).where(F.col("stat.value").isNotNull())
    return rows.select("league_key", "player_key", "week", "stat",
                       F.explode(F.try_element_at("_names", F.col("stat.stat_id"))).alias("named")).select(
        "league_key", "player_key", "week", "stat.stat_id", "stat.value", F.col("named.name").alias("stat_name"))


def picks(draft_results: DataFrame) -> DataFrame:
    """Picks that name a player."""
    return draft_results.where(F.col("player_key").isNotNull())


def join_draft(player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Round, pick and drafting team on every week of a player; NULL when undrafted."""
    d = picks(draft_results).select("league_key", "player_key", "pick", "round", "team_key")
    return (player_stats.select("league_key", "player_key", "week", "points", "player_name")
            .join(d, ["league_key", "player_key"], "left"))


def join_drafted_by(player_stats: DataFrame, draft_results: DataFrame, standings: DataFrame) -> DataFrame:
    """join_draft's rows with the drafting team resolved to its owner."""
    owners = standings.select("league_key", "team_key", F.col("owner").alias("drafted_by")).distinct()
    return join_draft(player_stats, draft_results).join(owners, ["league_key", "team_key"], "left")


def semi_rostered_players(player_stats: DataFrame, rosters: DataFrame) -> DataFrame:
    """All weeks of stats of players rostered in any week of their league.

    Rosters grow with the stats, however small their files are, so both sides are sorted and merged.
    """
    rostered = rosters.select("league_key", "player_key").distinct().hint("merge")
    return player_stats.join(rostered, ["league_key", "player_key"], "left_semi")


def draft_slot_points(player_stats: DataFrame, draft_results: DataFrame, ordered: bool = True) -> DataFrame:
    """Weekly points of every drafted player: one row per pick and week, in report order."""
    d = (picks(draft_results).where(F.col("pick").isNotNull() & F.col("round").isNotNull())
         .select("league_key", "player_key", "pick", "round"))
    s = player_stats.select("league_key", "player_key", "week", "points", "player_name")
    out = s.join(d, ["league_key", "player_key"]).select(
        "league_key", "round", "pick", "week", F.coalesce("points", F.lit(0.0)).alias("points"), "player_name")
    return out.orderBy("league_key", "round", "pick", "week") if ordered else out


def limit_head(report: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows of an ordered report (planned as a take-ordered, no full sort)."""
    return report.limit(n)


def points_by_pick(player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Average weekly points at each pick number, per season across all leagues."""
    rows = draft_slot_points(player_stats, draft_results, ordered=False)
    return rows.groupBy(C.game_id_of_league("league_key").alias("game_id"), "pick").agg(
        F.count(F.lit(1)).alias("player_weeks"),
        F.countDistinct("league_key").alias("leagues"),
        F.avg("points").alias("avg_points"))


def pick_season_points(player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Each pick that names a player, with the player's season points in its league (0.0 if none)."""
    # Rounded so that equal totals compare equal whatever order the sum ran in.
    totals = player_stats.groupBy("league_key", "player_key").agg(
        F.round(F.sum("points"), 6).alias("season_points"))
    return (picks(draft_results).select("league_key", "pick", "round", "player_key")
            .join(totals, ["league_key", "player_key"], "left")
            .withColumn("season_points", F.coalesce("season_points", F.lit(0.0))))


def points_by_draft_round(player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Average season points of drafted players by season and round across all leagues."""
    p = pick_season_points(player_stats, draft_results)
    return p.groupBy(C.game_id_of_league("league_key").alias("game_id"), "round").agg(
        F.count(F.lit(1)).alias("picks"), F.avg("season_points").alias("avg_points"))


def draft_pick_value(player_stats: DataFrame, draft_results: DataFrame) -> DataFrame:
    """Pick number minus the player's season-points rank among the league's picks.

    The rank window covers one league's draft, a few hundred picks at most.
    """
    p = pick_season_points(player_stats, draft_results)
    rank = F.rank().over(Window.partitionBy("league_key").orderBy(F.desc("season_points")))
    return p.select("league_key", "pick", "round", "player_key", "season_points",
                    rank.cast("int").alias("points_rank")).withColumn(
        "pick_value", (F.col("pick") - F.col("points_rank")).cast("int"))


def player_season_totals(player_stats: DataFrame) -> DataFrame:
    """Weeks with stats, total, average and best week (earliest on ties) per player and league."""
    best = F.max(F.struct(F.col("points"), (-F.col("week")).alias("neg_week")))
    out = player_stats.groupBy("league_key", "player_key").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("points").alias("total_points"), best.alias("_best"))
    return out.select("league_key", "player_key", "weeks", "total_points",
                      (F.col("total_points") / F.col("weeks")).alias("avg_points"),
                      (-F.col("_best.neg_week")).cast("int").alias("best_week"))


def stat_leaders(player_stats: DataFrame, stat_categories: DataFrame, top: int = 3) -> DataFrame:
    """Players ranked in the top `top` per league and named stat by season total (ties kept)."""
    v = named_stat_values(player_stats, stat_categories)
    totals = v.groupBy("league_key", "stat_name", "player_key").agg(F.sum("value").alias("total"))
    rank = F.rank().over(Window.partitionBy("league_key", "stat_name").orderBy(F.desc("total")))
    return (totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("league_key", "stat_name", "player_key", "total", "rank"))


def player_positions(rosters: DataFrame) -> DataFrame:
    """A player's position: first eligible position on its roster row of the latest week."""
    return (rosters.groupBy("league_key", "player_key")
            .agg(F.max_by(F.get(F.col("eligible_pos"), 0), F.col("week")).alias("position"))
            .where(F.col("position").isNotNull()))


def _positioned_points(player_stats: DataFrame, rosters: DataFrame) -> DataFrame:
    return (player_stats.select("league_key", "player_key", "points")
            .join(player_positions(rosters), ["league_key", "player_key"])
            .select(C.game_id_of_league("league_key").alias("game_id"), "position", "points"))


def nearest_rank_quantiles(df: DataFrame, keys: list[str], value: str,
                           quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles: the smallest value v with at least q * n values <= v.

    Values are first counted per distinct value (a combining aggregate), so the running total
    runs over a group's distinct values, not its rows; a group holding a third of the data costs
    no more than its value domain.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys)
    cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_c").over(cum)).withColumn("_n", F.sum("_c").over(w))
    aggs = []
    for name, q in quantiles.items():
        frac = Fraction(str(q))
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return counts.groupBy(*keys).agg(F.max("_n").cast("bigint").alias("n"), *aggs)


def position_points_quantiles(player_stats: DataFrame, rosters: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of weekly points by season and position."""
    pts = _positioned_points(player_stats, rosters)
    return nearest_rank_quantiles(pts, ["game_id", "position"], "points", {"p50": 0.5, "p90": 0.9})


def approx_points_quantiles(player_stats: DataFrame, rosters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weekly points by season and position.

    Greenwald-Khanna sketches merge per task, so the rank error stays within n / accuracy.
    """
    pts = _positioned_points(player_stats, rosters)
    q = F.percentile_approx("points", [0.5, 0.9], accuracy)
    return pts.groupBy("game_id", "position").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "game_id", "position", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_rostered(rosters: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct rostered players per season (HyperLogLog++ with relative error `rsd`)."""
    return (rosters.groupBy(C.game_id_of_player("player_key").alias("game_id"))
            .agg(F.approx_count_distinct("player_key", rsd).cast("double").alias("players")))


def sample_player_weeks(player_stats: DataFrame, rosters: DataFrame, fraction: float = 0.1,
                        seed: int = 7) -> DataFrame:
    """A uniform random sample of player-weeks of each season and position (a sampling operator).

    Each row is kept when a hash of its key and the seed falls below `fraction`, so every row of
    every stratum has the same chance and the sample does not depend on partitioning or order.
    """
    rows = (player_stats.select("league_key", "player_key", "week", "points")
            .join(player_positions(rosters), ["league_key", "player_key"]))
    h = F.xxhash64("league_key", "player_key", "week", F.lit(seed))
    bucket = F.pmod(h, F.lit(1_000_000))
    return rows.where(bucket < F.lit(int(fraction * 1_000_000))).select(
        C.game_id_of_league("league_key").alias("game_id"), "position", "league_key", "player_key", "week",
        "points")
