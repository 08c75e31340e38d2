WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)),
o AS (SELECT DISTINCT league_key, team_key, owner FROM st)
SELECT r.league_key, r.player_name, count(o.owner) AS total_weeks_owned
FROM r LEFT JOIN o ON o.league_key = r.league_key AND o.team_key = r.manager_key
WHERE r.player_name IS NOT NULL GROUP BY ALL
