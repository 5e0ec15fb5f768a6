WITH {{events}},
dayev AS (
  SELECT * FROM ev
  WHERE request_date = DATE '${day}'
    AND try_strptime(regexp_extract(file_name, 'scoreboard_([0-9]{8})', 1), '%Y%m%d')::DATE = DATE '${day}'
    AND event.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event.id ORDER BY fetched_at DESC, file_name DESC, position DESC) = 1
),
s AS (
  SELECT event.id AS game_id, event.date AS date, event.status.type.description AS status,
         event.competitions[1].venue.fullName AS venue,
         list_filter(event.competitions[1].competitors, lambda x: x.homeAway = 'home')[1] AS h,
         list_filter(event.competitions[1].competitors, lambda x: x.homeAway = 'away')[1] AS a
  FROM dayev
)
SELECT game_id, date, status, venue,
       h.team.id AS home_team_id, h.team.displayName AS home_team_name, h.team.abbreviation AS home_team_abbrev,
       a.team.id AS away_team_id, a.team.displayName AS away_team_name, a.team.abbreviation AS away_team_abbrev
FROM s
WHERE game_id IS NOT NULL AND date IS NOT NULL AND status IS NOT NULL
  AND h.team.id IS NOT NULL AND h.team.displayName IS NOT NULL AND h.team.abbreviation IS NOT NULL
  AND a.team.id IS NOT NULL AND a.team.displayName IS NOT NULL AND a.team.abbreviation IS NOT NULL
