WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key) AND player_key IS NOT NULL AND pick IS NOT NULL AND round IS NOT NULL),
ds AS (SELECT p.league_key, d.round, d.pick, p.week, coalesce(p.points, 0.0) AS points, p.player_name
       FROM p JOIN d ON d.league_key = p.league_key AND d.player_key = p.player_key)
SELECT * FROM ds ORDER BY league_key, round, pick, week
