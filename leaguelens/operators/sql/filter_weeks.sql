SELECT league_key, pulled_at, week, manager_key, player_key, pos FROM rosters WHERE week BETWEEN 1 AND 8
