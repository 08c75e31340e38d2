WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
g AS (SELECT *, (row_number() OVER (PARTITION BY league_key ORDER BY week, matchup_pos) - 1)::BIGINT AS game_reference FROM s),
tg AS (SELECT league_key, week, game_reference, team_1_key AS team_key, team_1_act AS act, team_1_proj AS proj, winner_key FROM g
       UNION ALL SELECT league_key, week, game_reference, team_2_key, team_2_act, team_2_proj, winner_key FROM g)
SELECT r.league_key, r.player_key, r.week, r.manager_key, tg.game_reference, tg.act AS actual_points, tg.proj AS proj_points,
       CASE WHEN r.manager_key = tg.winner_key THEN 'W' ELSE 'L' END AS game_result
FROM r LEFT JOIN tg ON tg.league_key = r.league_key AND tg.team_key = r.manager_key AND tg.week = r.week
