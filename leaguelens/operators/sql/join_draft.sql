WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key) AND player_key IS NOT NULL)
SELECT p.league_key, p.player_key, p.week, p.points, d.pick, d.round, d.team_key
FROM p LEFT JOIN d ON d.league_key = p.league_key AND d.player_key = p.player_key
