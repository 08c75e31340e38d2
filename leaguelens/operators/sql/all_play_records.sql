WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key) AND NOT is_playoffs),
x AS (SELECT league_key, week, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM s
  UNION ALL
  SELECT league_key, week, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM s),
y AS (SELECT * FROM x WHERE act IS NOT NULL)
SELECT a.league_key, a.team_key,
       sum(CASE WHEN b.act < a.act THEN 1 ELSE 0 END)::BIGINT AS all_play_wins,
       sum(CASE WHEN b.act > a.act THEN 1 ELSE 0 END)::BIGINT AS all_play_losses,
       sum(CASE WHEN b.act = a.act THEN 1 ELSE 0 END)::BIGINT AS all_play_ties
FROM y a JOIN y b ON a.league_key = b.league_key AND a.week = b.week
     AND a.team_key <> b.team_key
GROUP BY a.league_key, a.team_key
