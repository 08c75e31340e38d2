WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
sl AS (SELECT DISTINCT league_key, player_key, manager_key, week FROM r),
g AS (SELECT *, week - row_number() OVER (PARTITION BY league_key, player_key, manager_key ORDER BY week) AS grp FROM sl)
SELECT league_key, player_key, manager_key AS team_key, min(week) AS first_week, max(week) AS last_week,
       (max(week) - min(week) + 1)::INTEGER AS weeks
FROM g GROUP BY league_key, player_key, manager_key, grp
