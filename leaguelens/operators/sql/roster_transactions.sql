WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
sl AS (SELECT DISTINCT league_key, manager_key, week, player_key FROM r),
tw AS (SELECT DISTINCT league_key, manager_key, week FROM sl)
SELECT a.league_key, a.manager_key AS team_key, a.week, a.player_key, 'add' AS action FROM sl a
WHERE EXISTS (SELECT 1 FROM tw WHERE tw.league_key = a.league_key AND tw.manager_key = a.manager_key AND tw.week = a.week - 1)
  AND NOT EXISTS (SELECT 1 FROM sl b WHERE b.league_key = a.league_key AND b.manager_key = a.manager_key AND b.week = a.week - 1 AND b.player_key = a.player_key)
UNION ALL
SELECT a.league_key, a.manager_key, a.week + 1, a.player_key, 'drop' FROM sl a
WHERE EXISTS (SELECT 1 FROM tw WHERE tw.league_key = a.league_key AND tw.manager_key = a.manager_key AND tw.week = a.week + 1)
  AND NOT EXISTS (SELECT 1 FROM sl b WHERE b.league_key = a.league_key AND b.manager_key = a.manager_key AND b.week = a.week + 1 AND b.player_key = a.player_key)
