latest_docs AS (
  SELECT team.id AS team_id, * FROM team_documents
  WHERE team.id IS NOT NULL AND team.abbreviation IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team.id ORDER BY fetched_at DESC, file_name DESC) = 1
),
profiles AS (
  SELECT team_id, team.abbreviation AS abbreviation, team.displayName AS display_name,
         coalesce(team.isActive, true) AS is_active, team.standingSummary AS standing_summary,
         CASE team.groups.parent.id WHEN '5' THEN 'Eastern' WHEN '6' THEN 'Western' ELSE 'Unknown' END AS conference,
         CASE team.groups.id WHEN '9' THEN 'Southeast' WHEN '10' THEN 'Atlantic' WHEN '11' THEN 'Central'
              WHEN '12' THEN 'Northwest' WHEN '13' THEN 'Pacific' WHEN '14' THEN 'Southwest' ELSE 'Unknown' END AS division
  FROM latest_docs
),
nextg AS (
  SELECT team_id, team.nextEvent[1].date AS next_game_date, team.nextEvent[1].seasonType.name AS next_game_type,
         coalesce(list_filter(team.nextEvent[1].competitions[1].competitors, lambda c: c.team.id = team_id)[1].homeAway = 'home', false) AS next_game_is_home,
         list_filter(team.nextEvent[1].competitions[1].competitors, lambda c: c.team.id <> team_id)[1].team.id AS next_opponent
  FROM latest_docs
)
