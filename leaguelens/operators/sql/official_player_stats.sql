WITH e AS (SELECT player_key, week, league_key, pulled_at, unnest(stats) AS s, unnest(range(len(stats))) AS i FROM player_stats),
v AS (SELECT player_key, week, league_key, pulled_at, i, s.stat_id AS stat_id, s.value AS value FROM e WHERE s.value IS NOT NULL),
own AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY player_key, week, stat_id, league_key ORDER BY pulled_at DESC, i DESC) = 1),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY player_key, week, stat_id ORDER BY pulled_at DESC, league_key DESC, i DESC) = 1)
SELECT cur.player_key, cur.week, cur.stat_id, cur.value, count(*) AS leagues, count(*) FILTER (WHERE own.value <> cur.value) AS outdated_leagues
FROM cur JOIN own USING (player_key, week, stat_id) GROUP BY ALL
