WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), c AS (SELECT DISTINCT * FROM stat_categories),
e AS (SELECT league_key, player_key, week, (unnest(generate_series(0, len(stats) - 1)))::INTEGER AS stat_pos, unnest(stats) AS st FROM p WHERE len(stats) > 0),
v AS (SELECT e.league_key, c.name AS stat_name, e.player_key, e.st.value AS value
      FROM e JOIN c ON c.league_key = e.league_key AND c.stat_id = e.st.stat_id WHERE e.st.value IS NOT NULL),
t AS (SELECT league_key, stat_name, player_key, sum(value) AS total FROM v GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY league_key, stat_name ORDER BY total DESC) AS rk FROM t)
SELECT league_key, stat_name, player_key, total, rk::INTEGER AS rank FROM k WHERE rk <= 3
