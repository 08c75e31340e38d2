WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key) AND NOT is_playoffs),
x AS (SELECT league_key, week, is_tied, winner_key, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM s
  UNION ALL
  SELECT league_key, week, is_tied, winner_key, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM s),
rec AS (SELECT league_key, team_key, sum(CASE WHEN NOT is_tied AND team_key = winner_key THEN 1 ELSE 0 END)::BIGINT AS wins
        FROM x GROUP BY league_key, team_key),
y AS (SELECT *, count(*) OVER (PARTITION BY league_key, week) AS n FROM x WHERE act IS NOT NULL),
e AS (
  SELECT a.league_key, a.team_key,
         sum((CASE WHEN b.act < a.act THEN 1.0 WHEN b.act = a.act THEN 0.5 ELSE 0.0 END) / (a.n - 1)) AS ew
  FROM y a JOIN y b ON a.league_key = b.league_key AND a.week = b.week
       AND a.team_key <> b.team_key
  WHERE a.n >= 2
  GROUP BY a.league_key, a.team_key
)
SELECT rec.league_key, rec.team_key, rec.wins, coalesce(e.ew, 0.0) AS expected_wins,
       rec.wins - coalesce(e.ew, 0.0) AS luck
FROM rec LEFT JOIN e USING (league_key, team_key)
