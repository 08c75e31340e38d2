WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
w AS (
  SELECT league_key, week,
         bool_and(winner_key IS NOT NULL AND team_1_key IS NOT NULL AND team_1_name IS NOT NULL
                  AND team_1_proj IS NOT NULL AND team_1_act IS NOT NULL AND team_2_key IS NOT NULL
                  AND team_2_name IS NOT NULL AND team_2_proj IS NOT NULL AND team_2_act IS NOT NULL) AS ok
  FROM s GROUP BY league_key, week
),
kept AS (
  SELECT a.league_key, a.week FROM w a
  WHERE a.week >= 1 AND (SELECT count(*) FROM w b WHERE b.league_key = a.league_key AND b.week BETWEEN 1 AND a.week AND b.ok) = a.week
)
SELECT s.league_key, s.week, s.matchup_pos, s.winner_key FROM s JOIN kept USING (league_key, week)
