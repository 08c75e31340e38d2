WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key))
SELECT DISTINCT league_key, player_key, week, points FROM p
WHERE EXISTS (SELECT 1 FROM r WHERE r.league_key = p.league_key AND r.player_key = p.player_key)
