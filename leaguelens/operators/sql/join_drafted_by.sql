WITH p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)), d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key) AND player_key IS NOT NULL),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)), o AS (SELECT DISTINCT league_key, team_key, owner FROM st)
SELECT p.league_key, p.player_key, p.week, d.pick, d.round, o.owner AS drafted_by
FROM p LEFT JOIN d ON d.league_key = p.league_key AND d.player_key = p.player_key
       LEFT JOIN o ON o.league_key = p.league_key AND o.team_key = d.team_key
