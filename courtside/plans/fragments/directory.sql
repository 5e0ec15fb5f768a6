dir_entries AS (
  SELECT split_part(file_name, '/teams/', 1) AS league, l.slug AS league_slug_inner, t.team AS team
  FROM (SELECT file_name, unnest(s.leagues) AS l
        FROM (SELECT file_name, unnest(sports) AS s FROM team_directory)),
       LATERAL (SELECT unnest(l.teams) AS t)
),
dir_teams AS (
  SELECT league, team.id AS team_id, team.abbreviation AS abbreviation, team.displayName AS display_name,
         team.location AS location, team.name AS name
  FROM dir_entries
  WHERE team.id IS NOT NULL AND team.abbreviation IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY league, team.id ORDER BY team.abbreviation NULLS FIRST, team.displayName NULLS FIRST, team.location NULLS FIRST, team.name NULLS FIRST) = 1
)
