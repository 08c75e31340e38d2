SELECT DISTINCT player_key,
       CASE WHEN strpos(player_key, '.p.') > 0 THEN substr(player_key, 1, strpos(player_key, '.p.') - 1) ELSE player_key END AS game_id
FROM player_stats
