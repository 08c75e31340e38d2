WITH r AS (SELECT DISTINCT * FROM rosters t WHERE pulled_at = (SELECT max(pulled_at) FROM rosters u WHERE u.league_key = t.league_key)),
st AS (SELECT DISTINCT * FROM standings t WHERE pulled_at = (SELECT max(pulled_at) FROM standings u WHERE u.league_key = t.league_key))
SELECT coalesce(r.league_key, st.league_key) AS league_key, coalesce(r.manager_key, st.team_key) AS team_key,
       r.player_key, r.week, st.owner, st.trades, st.moves, st.draft_grade, st.points_for, st.points_against,
       st.percentage, st.rank, st.playoff_seed
FROM r FULL JOIN st ON r.league_key = st.league_key AND r.manager_key = st.team_key
