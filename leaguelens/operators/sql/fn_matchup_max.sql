SELECT league_key, pulled_at, week, matchup_pos,
       greatest(team_1_act, team_2_act) AS max_act, greatest(team_1_proj, team_2_proj) AS max_proj
FROM scores
