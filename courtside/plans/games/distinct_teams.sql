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
SELECT h.team.id AS team_id, h.team.abbreviation AS team_abbrev, h.team.displayName AS team_name FROM s
WHERE coalesce(h.team.id, h.team.abbreviation, h.team.displayName) IS NOT NULL
UNION
SELECT a.team.id, a.team.abbreviation, a.team.displayName FROM s
WHERE coalesce(a.team.id, a.team.abbreviation, a.team.displayName) IS NOT NULL
