WITH {{directory}}
SELECT league_slug_inner AS league, team.id AS team_id, team.abbreviation AS abbreviation, team.displayName AS display_name, team.location AS location, team.name AS name
FROM dir_entries WHERE team.id IS NOT NULL AND team.abbreviation IS NOT NULL
