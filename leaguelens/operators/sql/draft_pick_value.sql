WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key) AND player_key IS NOT NULL),
tot AS (SELECT league_key, player_key, round(sum(points), 6) AS sp FROM p GROUP BY ALL),
ps AS (SELECT d.league_key, d.pick, d.round, d.player_key, coalesce(tot.sp, 0.0) AS season_points
       FROM d LEFT JOIN tot USING (league_key, player_key)),
rk AS (SELECT *, (SELECT count(*) FROM ps b WHERE b.league_key = ps.league_key AND b.season_points > ps.season_points) + 1 AS points_rank FROM ps)
SELECT league_key, pick, round, player_key, season_points, points_rank::INTEGER AS points_rank,
       (pick - points_rank)::INTEGER AS pick_value FROM rk
