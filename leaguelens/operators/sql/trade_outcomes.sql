WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)),
r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
m AS (SELECT DISTINCT c.league_key, c.player_key, c.week, o.manager_key AS giver, c.manager_key AS taker
      FROM r c JOIN r o ON o.league_key = c.league_key AND o.player_key = c.player_key AND o.week = c.week - 1 WHERE o.manager_key <> c.manager_key),
s AS (SELECT m.*, coalesce((SELECT sum(points) FROM p WHERE p.league_key = m.league_key AND p.player_key = m.player_key AND p.week >= m.week), 0) AS points FROM m),
got AS (SELECT league_key, week, taker, giver, count(*) AS n, round(sum(points), 2) AS points FROM s GROUP BY ALL)
SELECT a.league_key, a.week, a.taker AS team_key, a.giver AS partner_key, a.n AS players_in, b.n AS players_out,
       a.points AS points_in, b.points AS points_out, round(a.points - b.points, 2) AS gain
FROM got a JOIN got b ON b.league_key = a.league_key AND b.week = a.week AND b.taker = a.giver AND b.giver = a.taker
