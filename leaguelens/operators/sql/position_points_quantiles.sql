WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
pos AS (SELECT league_key, player_key, arg_max(eligible_pos[1], week) AS position FROM r GROUP BY ALL),
x AS (SELECT split_part(p.league_key, '.l.', 1) AS game_id, pos.position, p.points
      FROM p JOIN pos USING (league_key, player_key) WHERE pos.position IS NOT NULL),
c AS (SELECT game_id, position, points, count(*) AS c FROM x WHERE points IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(c) OVER (PARTITION BY game_id, position ORDER BY points ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cu,
               sum(c) OVER (PARTITION BY game_id, position) AS n FROM c)
SELECT game_id, position, max(n)::BIGINT AS n, min(points) FILTER (WHERE cu * 2 >= n) AS p50,
       min(points) FILTER (WHERE cu * 10 >= n * 9) AS p90
FROM cum GROUP BY ALL
