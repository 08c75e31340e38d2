WITH k AS (SELECT DISTINCT player_key,
       CASE WHEN strpos(player_key, '.p.') > 0 THEN substr(player_key, 1, strpos(player_key, '.p.') - 1) ELSE player_key END AS g
FROM player_stats)
SELECT player_key, CASE g WHEN '348' THEN '2015' WHEN '359' THEN '2016' WHEN '371' THEN '2017' WHEN '380' THEN '2018'
                          WHEN '390' THEN '2019' WHEN '399' THEN '2020' ELSE g END AS league_year FROM k
