WITH m AS (SELECT DISTINCT * FROM scores WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM scores GROUP BY league_key)),
r AS (SELECT DISTINCT league_key, player_key, week, manager_key AS team, pos FROM rosters
      WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM rosters GROUP BY league_key)),
s AS (SELECT DISTINCT league_key, player_key, week, points FROM player_stats
      WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM player_stats GROUP BY league_key)),
t AS (SELECT r.league_key, team, r.week, coalesce(sum(points), 0.0) AS total, count(*) - count(s.player_key) AS missing
      FROM r LEFT JOIN s USING (league_key, player_key, week) WHERE pos NOT IN ('BN', 'IR') GROUP BY ALL),
j AS (SELECT m.*, a.total AS r1, b.total AS r2, a.missing + b.missing AS missing
      FROM m LEFT JOIN t a ON a.league_key = m.league_key AND a.week = m.week AND a.team = m.team_1_key
      LEFT JOIN t b ON b.league_key = m.league_key AND b.week = m.week AND b.team = m.team_2_key)
SELECT league_key, week, matchup_pos, coalesce(r1, 0.0) AS restated_1, coalesce(r2, 0.0) AS restated_2,
       CASE WHEN missing IS NULL OR missing > 0 THEN 'incomplete'
            WHEN sign(round(r1, 2) - round(r2, 2)) <> sign(round(team_1_act, 2) - round(team_2_act, 2)) THEN 'result_changed'
            WHEN round(r1, 2) <> round(team_1_act, 2) OR round(r2, 2) <> round(team_2_act, 2) THEN 'points_changed'
            ELSE 'same' END AS status
FROM j
