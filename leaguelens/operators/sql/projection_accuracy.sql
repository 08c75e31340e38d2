WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
x AS (SELECT league_key, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM s
  UNION ALL
  SELECT league_key, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM s),
e AS (SELECT league_key, count(*) AS sides, avg(abs(act - proj)) AS mae FROM x
      WHERE act IS NOT NULL AND proj IS NOT NULL GROUP BY league_key),
f AS (SELECT league_key, count(*) AS favorites,
             avg(CASE WHEN (team_1_proj > team_2_proj AND team_1_act > team_2_act)
                        OR (team_2_proj > team_1_proj AND team_2_act > team_1_act) THEN 1.0 ELSE 0.0 END) AS favorite_win_rate
      FROM s WHERE NOT is_tied AND team_1_proj <> team_2_proj GROUP BY league_key),
l AS (SELECT DISTINCT league_key FROM s)
SELECT l.league_key, coalesce(e.sides, 0)::BIGINT AS sides, e.mae, coalesce(f.favorites, 0)::BIGINT AS favorites,
       f.favorite_win_rate
FROM l LEFT JOIN e USING (league_key) LEFT JOIN f USING (league_key)
