WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)),
r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
pos AS (SELECT league_key, player_key, arg_max(eligible_pos[1], week) AS position FROM r GROUP BY ALL),
pts AS (SELECT league_key, player_key, position, round(sum(points), 2) AS season_points FROM p JOIN pos USING (league_key, player_key)
        WHERE position IS NOT NULL GROUP BY ALL),
weeks AS (SELECT league_key, count(DISTINCT week) AS n FROM r GROUP BY ALL),
need AS (SELECT r.league_key, pos.position, ceil(count(*) / any_value(weeks.n)) AS s FROM r JOIN pos USING (league_key, player_key)
         JOIN weeks ON weeks.league_key = r.league_key WHERE r.pos NOT IN ('BN', 'IR') GROUP BY ALL),
lists AS (SELECT league_key, position, list(season_points ORDER BY season_points DESC) AS points FROM pts GROUP BY ALL),
v AS (SELECT pts.*, round(season_points - coalesce(lists.points[(coalesce(need.s, 0) + 1)::BIGINT], 0), 2) AS value
      FROM pts JOIN lists USING (league_key, position) LEFT JOIN need USING (league_key, position))
SELECT league_key, player_key, position, season_points, value, (rank() OVER (PARTITION BY league_key ORDER BY value DESC))::INT AS value_rank FROM v
