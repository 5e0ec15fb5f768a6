WITH {{events}},
s AS (
  SELECT file_name, fetched_at, position, event,
         event.competitions[1] AS comp,
         list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))[1] AS h,
         list_filter(event.competitions[1].competitors, lambda x: NOT coalesce(x.homeAway = 'home', false))[1] AS a
  FROM ev
  WHERE len(event.competitions[1].competitors) = 2
    AND len(list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))) = 1
)
SELECT file_name, fetched_at, position, event.id AS game_id, event.date AS date,
       event.status.type.description AS status,
       h.team.id AS home_team_id, h.team.displayName AS home_team_name, h.team.abbreviation AS home_team_abbrev,
       CASE WHEN regexp_full_match(h.score, '[+-]?[0-9]+') THEN try_cast(h.score AS INTEGER) END AS home_score,
       a.team.id AS away_team_id, a.team.displayName AS away_team_name, a.team.abbreviation AS away_team_abbrev,
       CASE WHEN regexp_full_match(a.score, '[+-]?[0-9]+') THEN try_cast(a.score AS INTEGER) END AS away_score,
       comp.venue.fullName AS venue, comp.attendance AS attendance, event.season.year::INTEGER AS season
FROM s
