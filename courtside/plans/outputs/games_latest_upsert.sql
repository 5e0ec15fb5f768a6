WITH {{events}},
s AS (
  SELECT ev.*, event.id AS game_id, event.competitions[1].competitors AS cs,
         len(cs) = 2 AND len(list_filter(cs, lambda x: coalesce(x.homeAway = 'home', false))) = 1 AS two_sided,
         CASE WHEN two_sided THEN list_filter(cs, lambda x: coalesce(x.homeAway = 'home', false))[1] END AS h,
         CASE WHEN two_sided THEN list_filter(cs, lambda x: NOT coalesce(x.homeAway = 'home', false))[1] END AS a
  FROM ev
  WHERE event.id IS NOT NULL
),
agg AS (
  SELECT game_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetch_count FROM s GROUP BY game_id
),
latest AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, file_name DESC, position DESC) = 1
)
SELECT l.game_id, event.status.type.description AS status, event.date AS date, h.team.id AS home_team_id,
       a.team.id AS away_team_id,
       CASE WHEN regexp_full_match(h.score, '[+-]?[0-9]+') THEN try_cast(h.score AS INTEGER) END AS home_score,
       CASE WHEN regexp_full_match(a.score, '[+-]?[0-9]+') THEN try_cast(a.score AS INTEGER) END AS away_score,
       first_seen, last_seen, fetch_count
FROM latest l JOIN agg USING (game_id)
