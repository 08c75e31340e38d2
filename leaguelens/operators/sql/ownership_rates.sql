WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
x AS (SELECT DISTINCT split_part(league_key, '.l.', 1) AS game_id, week, league_key, player_key FROM r),
lw AS (SELECT game_id, week, count(DISTINCT league_key) AS league_weeks FROM x GROUP BY ALL)
SELECT x.game_id, x.week, x.player_key, count(*) AS leagues, lw.league_weeks, count(*) / lw.league_weeks AS rate
FROM x JOIN lw USING (game_id, week) GROUP BY x.game_id, x.week, x.player_key, lw.league_weeks
