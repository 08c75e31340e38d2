WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key))
SELECT DISTINCT c.league_key, c.player_key, c.week, p.manager_key AS from_team, c.manager_key AS to_team
FROM r c JOIN r p ON p.league_key = c.league_key AND p.player_key = c.player_key AND p.week = c.week - 1
WHERE p.manager_key <> c.manager_key
