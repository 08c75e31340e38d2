WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), c AS (SELECT DISTINCT * FROM stat_categories),
e AS (SELECT league_key, player_key, week, (unnest(generate_series(0, len(stats) - 1)))::INTEGER AS stat_pos, unnest(stats) AS st FROM p WHERE len(stats) > 0)
SELECT e.league_key, e.player_key, e.week, e.stat_pos, e.st.stat_id AS stat_id, c.name, e.st.value AS value
FROM e LEFT JOIN c ON c.league_key = e.league_key AND c.stat_id = e.st.stat_id
