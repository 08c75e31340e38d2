WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
p AS (SELECT DISTINCT * FROM player_stats t WHERE pulled_at = (SELECT max(pulled_at) FROM player_stats u WHERE u.league_key = t.league_key)),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)),
s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
d AS (SELECT DISTINCT * FROM draft_results t WHERE pulled_at = (SELECT max(pulled_at) FROM draft_results u WHERE u.league_key = t.league_key) AND player_key IS NOT NULL),
o AS (SELECT DISTINCT league_key, team_key, owner FROM st),
sp AS (SELECT * FROM p WHERE EXISTS (SELECT 1 FROM r WHERE r.league_key = p.league_key AND r.player_key = p.player_key)),
po AS (SELECT sp.league_key, sp.player_key, sp.week, sp.player_name AS stats_name, coalesce(sp.points, 0.0) AS points,
              d.pick, d.round, o.owner AS drafted_by
       FROM sp LEFT JOIN d ON d.league_key = sp.league_key AND d.player_key = sp.player_key
               LEFT JOIN o ON o.league_key = sp.league_key AND o.team_key = d.team_key),
rp AS (SELECT coalesce(r.league_key, po.league_key) AS league_key, coalesce(r.player_key, po.player_key) AS player_key,
              coalesce(r.week, po.week) AS week, r.manager_key, po.stats_name, po.points, po.pick, po.round, po.drafted_by
       FROM r FULL JOIN po ON r.league_key = po.league_key AND r.player_key = po.player_key AND r.week = po.week),
rps AS (SELECT coalesce(rp.league_key, st.league_key) AS league_key, rp.player_key, rp.week, rp.stats_name, rp.points,
               rp.pick, rp.round, rp.drafted_by, st.team_key AS standings_team, st.owner
        FROM rp FULL JOIN st ON rp.league_key = st.league_key AND rp.manager_key = st.team_key),
wo AS (SELECT r.league_key, r.player_name, count(o.owner) AS total_weeks_owned
       FROM r LEFT JOIN o ON o.league_key = r.league_key AND o.team_key = r.manager_key
       WHERE r.player_name IS NOT NULL GROUP BY ALL),
g AS (SELECT *, (row_number() OVER (PARTITION BY league_key ORDER BY week, matchup_pos) - 1)::BIGINT AS game_reference FROM s),
tg AS (SELECT league_key, week, game_reference, team_1_key AS team_key, winner_key FROM g
       UNION ALL SELECT league_key, week, game_reference, team_2_key, winner_key FROM g),
go AS (SELECT DISTINCT r.league_key, tg.game_reference, o.owner
       FROM r LEFT JOIN o ON o.league_key = r.league_key AND o.team_key = r.manager_key
              LEFT JOIN tg ON tg.league_key = r.league_key AND tg.team_key = r.manager_key AND tg.week = r.week
       WHERE tg.game_reference IS NOT NULL AND o.owner IS NOT NULL),
opp AS (SELECT a.league_key, a.game_reference, a.owner, b.owner AS owner_opponent
        FROM go a JOIN go b ON a.league_key = b.league_key AND a.game_reference = b.game_reference AND a.owner <> b.owner),
m AS (
  SELECT rps.league_key, rps.player_key, rps.week, rps.owner, rps.stats_name AS player_name, rps.points,
         wo.total_weeks_owned, tg.game_reference, opp.owner_opponent,
         CASE WHEN tg.team_key = tg.winner_key THEN 'W' ELSE 'L' END AS game_result, rps.pick, rps.round, rps.drafted_by
  FROM rps
  LEFT JOIN wo ON wo.league_key = rps.league_key AND wo.player_name = rps.stats_name
  LEFT JOIN tg ON tg.league_key = rps.league_key AND tg.team_key = rps.standings_team AND tg.week = rps.week
  LEFT JOIN opp ON opp.league_key = rps.league_key AND opp.game_reference = tg.game_reference AND opp.owner = rps.owner
)
SELECT count(*) AS rows, 67 AS columns FROM m
