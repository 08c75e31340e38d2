WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key) AND NOT is_playoffs),
x AS (SELECT league_key, week, is_tied, winner_key, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM s
  UNION ALL
  SELECT league_key, week, is_tied, winner_key, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM s)
SELECT league_key, team_key, count(*) AS games,
       sum(CASE WHEN NOT is_tied AND team_key = winner_key THEN 1 ELSE 0 END)::BIGINT AS wins,
       sum(CASE WHEN NOT is_tied AND NOT coalesce(team_key = winner_key, false) THEN 1 ELSE 0 END)::BIGINT AS losses,
       sum(CASE WHEN is_tied THEN 1 ELSE 0 END)::BIGINT AS ties,
       sum(act) AS points_for, sum(opp_act) AS points_against
FROM x GROUP BY league_key, team_key
