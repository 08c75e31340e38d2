WITH s AS (SELECT DISTINCT * FROM scores t WHERE pulled_at = (SELECT max(pulled_at) FROM scores u WHERE u.league_key = t.league_key)),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key)),
o AS (SELECT DISTINCT league_key, team_key, owner FROM st),
m AS (
  SELECT s.*, o1.owner AS owner_1, o2.owner AS owner_2 FROM s
  LEFT JOIN o o1 ON o1.league_key = s.league_key AND o1.team_key = s.team_1_key
  LEFT JOIN o o2 ON o2.league_key = s.league_key AND o2.team_key = s.team_2_key
),
v AS (
  SELECT split_part(league_key, '.l.', 2) AS league_id,
         CASE WHEN owner_1 < owner_2 THEN owner_1 ELSE owner_2 END AS owner_a,
         CASE WHEN owner_1 < owner_2 THEN owner_2 ELSE owner_1 END AS owner_b,
         CASE WHEN owner_1 < owner_2 THEN team_1_key ELSE team_2_key END AS team_a,
         CASE WHEN owner_1 < owner_2 THEN team_2_key ELSE team_1_key END AS team_b,
         winner_key, is_tied
  FROM m WHERE owner_1 IS NOT NULL AND owner_2 IS NOT NULL AND owner_1 <> '--hidden--' AND owner_2 <> '--hidden--'
         AND owner_1 <> owner_2
)
SELECT league_id, owner_a, owner_b, count(*) AS games,
       sum(CASE WHEN team_a = winner_key THEN 1 ELSE 0 END)::BIGINT AS wins_a,
       sum(CASE WHEN team_b = winner_key THEN 1 ELSE 0 END)::BIGINT AS wins_b,
       sum(CASE WHEN is_tied THEN 1 ELSE 0 END)::BIGINT AS ties
FROM v GROUP BY ALL
