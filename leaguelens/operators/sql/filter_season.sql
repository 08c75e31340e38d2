SELECT league_key, pulled_at, week, player_key, points FROM player_stats
WHERE league_key IN (SELECT regexp_replace(game_id, '^\s+|\s+$', '', 'g') || '.l.' || regexp_replace(league_id, '^\s+|\s+$', '', 'g') FROM league_registry WHERE year IN (2019, 2021))
