WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key))
SELECT league_key, player_key, count(*) AS weeks, sum(points) AS total_points, sum(points) / count(*) AS avg_points,
       arg_min(week, struct_pack(np := -points, w := week))::INTEGER AS best_week
FROM p GROUP BY ALL
