WITH {{current}},
s AS (
  SELECT c.game_id, c.event,
         list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))[1] AS h,
         list_filter(event.competitions[1].competitors, lambda x: NOT coalesce(x.homeAway = 'home', false))[1] AS a
  FROM cur c
  WHERE len(event.competitions[1].competitors) = 2
    AND len(list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))) = 1
),
x AS (
  SELECT game_id, event.status.type.description AS status,
         CASE WHEN regexp_full_match(h.score, '[+-]?[0-9]+') THEN try_cast(h.score AS INTEGER) END AS home_score,
         CASE WHEN regexp_full_match(a.score, '[+-]?[0-9]+') THEN try_cast(a.score AS INTEGER) END AS away_score
  FROM s
)
SELECT game_id, status, home_score, away_score,
       coalesce(status NOT IN ('Scheduled', 'Postponed', 'Canceled'), true) AS played_status,
       coalesce(status = 'Final' AND home_score IS NOT NULL AND away_score IS NOT NULL, false) AS played_final,
       coalesce(home_score > 0 AND away_score > 0, false) AS played_positive_scores,
       home_score IS NOT NULL AND away_score IS NOT NULL AS played_scores_present
FROM x
