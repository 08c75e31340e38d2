WITH st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)), s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)), r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key)),
k AS (SELECT league_key FROM st UNION SELECT league_key FROM s UNION SELECT league_key FROM r
      UNION SELECT league_key FROM p UNION SELECT league_key FROM d)
SELECT k.league_key,
       (SELECT count(*) FROM st WHERE st.league_key = k.league_key) AS teams,
       (SELECT max(week) FROM s WHERE s.league_key = k.league_key) AS weeks,
       (SELECT count(*) FROM s WHERE s.league_key = k.league_key) AS matchups,
       (SELECT count(DISTINCT player_key) FROM r WHERE r.league_key = k.league_key) AS players,
       (SELECT count(*) FROM p WHERE p.league_key = k.league_key) AS player_weeks,
       (SELECT count(*) FROM d WHERE d.league_key = k.league_key) AS picks
FROM k
