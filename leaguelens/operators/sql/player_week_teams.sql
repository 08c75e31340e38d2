WITH k AS (SELECT league_key, pulled_at, max(week) AS as_of_week FROM rosters GROUP BY ALL),
named AS (SELECT * FROM rosters QUALIFY row_number() OVER (PARTITION BY league_key, pulled_at, player_key ORDER BY week DESC) = 1),
weeks AS (SELECT DISTINCT player_key, week FROM rosters)
SELECT w.player_key, w.week, n.team_name, k.as_of_week
FROM weeks w JOIN named n USING (player_key) JOIN k ON k.league_key = n.league_key AND k.pulled_at = n.pulled_at AND k.as_of_week >= w.week
QUALIFY row_number() OVER (PARTITION BY w.player_key, w.week ORDER BY k.as_of_week, k.pulled_at, k.league_key) = 1
