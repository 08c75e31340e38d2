SELECT league_key, pulled_at, week, matchup_pos, 1::INTEGER AS side, team_1_key AS team_key,
       CASE WHEN team_1_key = winner_key THEN 'W' ELSE 'L' END AS result FROM scores
UNION ALL
SELECT league_key, pulled_at, week, matchup_pos, 2::INTEGER, team_2_key,
       CASE WHEN team_2_key = winner_key THEN 'W' ELSE 'L' END FROM scores
