WITH r AS (SELECT DISTINCT league_key, player_key, week, manager_key AS team, pos FROM rosters
           WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM rosters GROUP BY league_key)),
s AS (SELECT DISTINCT league_key, player_key, week, points FROM player_stats
      WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM player_stats GROUP BY league_key)),
d AS (SELECT DISTINCT league_key, player_key, team_key AS team FROM draft_results
      WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM draft_results GROUP BY league_key)),
runs AS (SELECT *, week - row_number() OVER (PARTITION BY league_key, player_key, team ORDER BY week) AS run FROM r),
stints AS (SELECT league_key, player_key, team, run, min(week) AS start FROM runs GROUP BY ALL),
sources AS (
    SELECT st.*, CASE
        WHEN EXISTS (SELECT 1 FROM r WHERE r.league_key = st.league_key AND r.player_key = st.player_key
                     AND r.week = st.start - 1 AND r.team <> st.team) THEN 'trade'
        WHEN st.start = (SELECT min(week) FROM r WHERE r.league_key = st.league_key)
             AND EXISTS (SELECT 1 FROM d WHERE d.league_key = st.league_key AND d.player_key = st.player_key AND d.team = st.team) THEN 'draft'
        ELSE 'pickup' END AS source
    FROM stints st),
totals AS (
    SELECT league_key, team AS team_key, source, count(DISTINCT player_key) AS players,
           count(*) FILTER (pos NOT IN ('BN', 'IR')) AS starts, coalesce(sum(points) FILTER (pos NOT IN ('BN', 'IR')), 0.0) AS points
    FROM runs JOIN sources USING (league_key, player_key, team, run) LEFT JOIN s USING (league_key, player_key, week)
    GROUP BY ALL)
SELECT *, points / nullif(sum(points) OVER (PARTITION BY league_key, team_key), 0) AS share FROM totals
