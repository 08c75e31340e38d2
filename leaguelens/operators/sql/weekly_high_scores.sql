WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
x AS (SELECT league_key, week, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM s
  UNION ALL
  SELECT league_key, week, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM s)
SELECT DISTINCT league_key, week, team_key, act AS points FROM x
WHERE act = (SELECT max(act) FROM x y WHERE y.league_key = x.league_key AND y.week = x.week)
