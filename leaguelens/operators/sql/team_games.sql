WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
g AS (
  SELECT *, (row_number() OVER (PARTITION BY league_key ORDER BY week, matchup_pos) - 1)::BIGINT AS game_reference,
         greatest(team_1_act, team_2_act) AS max_act, greatest(team_1_proj, team_2_proj) AS max_proj
  FROM s
)
SELECT league_key, game_reference, 1::INTEGER AS side, week, is_playoffs, is_consolation, is_tied, winner_key,
       team_1_key AS team_key, team_1_name AS team_name, team_1_act AS actual_points, team_1_proj AS proj_points,
       max_act, max_proj FROM g
UNION ALL
SELECT league_key, game_reference, 2::INTEGER, week, is_playoffs, is_consolation, is_tied, winner_key,
       team_2_key, team_2_name, team_2_act, team_2_proj, max_act, max_proj FROM g
ORDER BY league_key, game_reference, side
