WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)), p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)),
j AS (SELECT r.*, coalesce(p.points, 0.0) AS pts FROM r LEFT JOIN p USING (league_key, player_key, week))
SELECT league_key, manager_key AS team_key, week, count(*) FILTER (WHERE pos IN ('BN', 'IR')) AS bench_players,
       coalesce(sum(pts) FILTER (WHERE pos IN ('BN', 'IR')), 0.0) AS bench_points
FROM j GROUP BY ALL
