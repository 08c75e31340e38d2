WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key) AND NOT is_playoffs),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)),
x AS (SELECT league_key, is_tied, winner_key, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM s
  UNION ALL
  SELECT league_key, is_tied, winner_key, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM s),
rec AS (
  SELECT league_key, team_key,
         sum(CASE WHEN NOT is_tied AND team_key = winner_key THEN 1 ELSE 0 END) AS wins,
         sum(CASE WHEN NOT is_tied AND NOT coalesce(team_key = winner_key, false) THEN 1 ELSE 0 END) AS losses,
         sum(CASE WHEN is_tied THEN 1 ELSE 0 END) AS ties, sum(act) AS pf
  FROM x GROUP BY ALL
),
o AS (SELECT DISTINCT league_key, team_key, owner FROM st)
SELECT split_part(rec.league_key, '.l.', 2) AS league_id, o.owner, count(DISTINCT rec.league_key) AS seasons,
       sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses, sum(ties)::BIGINT AS ties, sum(pf) AS points_for
FROM rec JOIN o USING (league_key, team_key) GROUP BY ALL
