SELECT DISTINCT league_key, player_key FROM rosters
