WITH p AS (SELECT DISTINCT league_key, pulled_at, player_key, week, points FROM player_stats),
lt AS (SELECT league_key, max(pulled_at) AS latest FROM p GROUP BY ALL),
nw AS (SELECT p.* FROM p JOIN lt ON lt.league_key = p.league_key AND p.pulled_at = lt.latest),
od AS (SELECT p.league_key, p.player_key, p.week, max(p.pulled_at) AS opa, arg_max(p.points, p.pulled_at) AS op
       FROM p JOIN lt ON lt.league_key = p.league_key AND p.pulled_at < lt.latest GROUP BY ALL)
SELECT nw.league_key, nw.player_key, nw.week, od.opa AS old_pulled_at, nw.pulled_at AS new_pulled_at,
       od.op AS old_points, nw.points AS new_points
FROM nw JOIN od USING (league_key, player_key, week) WHERE od.op IS DISTINCT FROM nw.points
