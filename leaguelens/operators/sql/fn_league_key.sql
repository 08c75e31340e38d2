SELECT entry_pos, regexp_replace(game_id, '^\s+|\s+$', '', 'g') || '.l.' || regexp_replace(league_id, '^\s+|\s+$', '', 'g') AS league_key FROM league_registry
