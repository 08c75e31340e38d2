WITH m AS (SELECT DISTINCT * FROM scores WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM scores GROUP BY league_key)
           AND NOT is_playoffs),
r AS (SELECT DISTINCT league_key, player_key, week, manager_key AS team, pos FROM rosters
      WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM rosters GROUP BY league_key)),
s AS (SELECT DISTINCT league_key, player_key, week, stats FROM player_stats
      WHERE (league_key, pulled_at) IN (SELECT (league_key, max(pulled_at)) FROM player_stats GROUP BY league_key)),
e AS (SELECT league_key, player_key, week, unnest(stats) AS stat FROM s),
x AS (SELECT r.league_key, r.team, r.week, sum(coalesce(stat.value, 0) * CASE c.name WHEN 'Passing Touchdowns' THEN 2 ELSE -1 END) AS extra
      FROM r JOIN e USING (league_key, player_key, week)
      JOIN (SELECT DISTINCT league_key, stat_id, name FROM stat_categories) c ON c.league_key = r.league_key AND c.stat_id = e.stat.stat_id
      WHERE pos NOT IN ('BN', 'IR') AND c.name IN ('Passing Touchdowns', 'Interceptions') GROUP BY ALL),
sides AS (SELECT league_key, week, team_1_key AS team, team_1_act AS act, team_2_key AS other, team_2_act AS other_act FROM m
          UNION ALL SELECT league_key, week, team_2_key, team_2_act, team_1_key, team_1_act FROM m),
g AS (SELECT s.*, act + coalesce(a.extra, 0) AS new, other_act + coalesce(b.extra, 0) AS other_new
      FROM sides s LEFT JOIN x a ON a.league_key = s.league_key AND a.week = s.week AND a.team = s.team
      LEFT JOIN x b ON b.league_key = s.league_key AND b.week = s.week AND b.team = s.other),
t AS (SELECT league_key, team AS team_key, count(*) FILTER (round(new, 2) > round(other_new, 2)) AS wins,
             count(*) FILTER (round(new, 2) < round(other_new, 2)) AS losses, count(*) FILTER (round(new, 2) = round(other_new, 2)) AS ties,
             sum(new) AS points_for, round(sum(act), 2) AS old_points,
             sum(CASE WHEN round(act, 2) > round(other_act, 2) THEN 1 WHEN round(act, 2) = round(other_act, 2) THEN 0.5 ELSE 0 END) AS old_wins
      FROM g GROUP BY ALL)
SELECT league_key, team_key, wins, losses, ties, points_for,
       rank() OVER (PARTITION BY league_key ORDER BY wins + ties / 2.0 DESC, round(points_for, 2) DESC)::INT AS new_rank,
       rank() OVER (PARTITION BY league_key ORDER BY old_wins DESC, old_points DESC)::INT AS old_rank
FROM t
