WITH p AS (SELECT DISTINCT * FROM player_stats)
SELECT league_key, player_key, week, pulled_at, player_name, points FROM p
QUALIFY row_number() OVER (PARTITION BY league_key, player_key, week ORDER BY pulled_at DESC) = 1
