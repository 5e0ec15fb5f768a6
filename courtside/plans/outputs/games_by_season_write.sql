WITH {{current}},
s AS (
  SELECT c.game_id, c.request_date, c.event,
         list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))[1] AS h,
         list_filter(event.competitions[1].competitors, lambda x: NOT coalesce(x.homeAway = 'home', false))[1] AS a
  FROM cur c
  WHERE len(event.competitions[1].competitors) = 2
    AND len(list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))) = 1
)
SELECT k.season, s.game_id, event.date AS date, event.status.type.description AS status,
       h.team.id AS home_team_id, a.team.id AS away_team_id,
       CASE WHEN regexp_full_match(h.score, '[+-]?[0-9]+') THEN try_cast(h.score AS INTEGER) END AS home_score,
       CASE WHEN regexp_full_match(a.score, '[+-]?[0-9]+') THEN try_cast(a.score AS INTEGER) END AS away_score
FROM s JOIN season_calendar k ON s.request_date BETWEEN k.start_date AND k.end_date
