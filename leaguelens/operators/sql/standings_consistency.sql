WITH x AS (SELECT league_key, pulled_at, 1 AS side, team_1_key AS team_key, team_1_name AS team_name, team_1_proj AS proj, team_1_act AS act, team_2_key AS opp_key, team_2_act AS opp_act FROM scores
  UNION ALL
  SELECT league_key, pulled_at, 2 AS side, team_2_key, team_2_name, team_2_proj, team_2_act, team_1_key, team_1_act FROM scores),
c AS (SELECT league_key, pulled_at, team_key, sum(act) AS cf, sum(opp_act) AS ca FROM x GROUP BY ALL)
SELECT st.team_key, st.pulled_at, st.points_for AS reported_for, coalesce(c.cf, 0.0) AS computed_for,
       st.points_against AS reported_against, coalesce(c.ca, 0.0) AS computed_against,
       coalesce(abs(st.points_for - coalesce(c.cf, 0.0)) < 0.01 AND abs(st.points_against - coalesce(c.ca, 0.0)) < 0.01, false) AS consistent
FROM standings st LEFT JOIN c ON c.league_key = st.league_key AND c.pulled_at = st.pulled_at AND c.team_key = st.team_key
