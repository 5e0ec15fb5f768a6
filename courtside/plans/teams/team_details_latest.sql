WITH {{team_docs}}
SELECT team_id, team.abbreviation AS abbreviation, team.displayName AS display_name, team.isActive AS is_active, team.standingSummary AS standing_summary, team.groups.id AS division_id, team.groups.parent.id AS conference_id, fetched_at FROM latest_docs
