WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
c AS (SELECT split_part(league_key, '.l.', 1) AS game_id, player_key, count(DISTINCT league_key) AS leagues FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY leagues DESC, player_key ASC) AS rk FROM c)
SELECT game_id, rk::INTEGER AS rank, player_key, leagues FROM k WHERE rk <= 10
