WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)), p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key))
SELECT coalesce(r.league_key, p.league_key) AS league_key, coalesce(r.player_key, p.player_key) AS player_key,
       coalesce(r.week, p.week) AS week, r.manager_key, r.pos, r.player_name AS roster_name, p.player_name AS stats_name, p.points
FROM r FULL JOIN p ON r.league_key = p.league_key AND r.player_key = p.player_key AND r.week = p.week
