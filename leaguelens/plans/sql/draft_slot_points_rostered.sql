WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)),
d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key) AND player_key IS NOT NULL),
sp AS (SELECT * FROM p WHERE EXISTS (SELECT 1 FROM r WHERE r.league_key = p.league_key AND r.player_key = p.player_key))
SELECT sp.league_key, d.round, d.pick, sp.week, coalesce(sp.points, 0.0) AS points, sp.player_name
FROM sp JOIN d ON d.league_key = sp.league_key AND d.player_key = sp.player_key
WHERE d.round IS NOT NULL AND d.pick IS NOT NULL
ORDER BY sp.league_key, d.round, d.pick, sp.week
