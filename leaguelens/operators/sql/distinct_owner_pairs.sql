WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)),
s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
g AS (SELECT *, (row_number() OVER (PARTITION BY league_key ORDER BY week, matchup_pos) - 1)::BIGINT AS game_reference FROM s),
tg AS (SELECT league_key, week, game_reference, team_1_key AS team_key FROM g UNION ALL SELECT league_key, week, game_reference, team_2_key FROM g),
o AS (SELECT DISTINCT league_key, team_key, owner FROM st),
go AS (
  SELECT DISTINCT r.league_key, tg.game_reference, o.owner
  FROM r LEFT JOIN o ON o.league_key = r.league_key AND o.team_key = r.manager_key
         LEFT JOIN tg ON tg.league_key = r.league_key AND tg.team_key = r.manager_key AND tg.week = r.week
  WHERE tg.game_reference IS NOT NULL AND o.owner IS NOT NULL
)
SELECT DISTINCT 'team' AS kind, league_key, team_key AS id, owner FROM st
UNION ALL
SELECT 'game', league_key, CAST(game_reference AS VARCHAR), owner FROM go
