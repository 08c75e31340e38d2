WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key))
SELECT league_key, manager_key AS team_key, week, player_key, pos FROM r WHERE bye_week AND pos NOT IN ('BN', 'IR')
