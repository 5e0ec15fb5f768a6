WITH {{injuries}}
SELECT snapshot_file, position, keyword, team_id, report_date, severity, headline FROM reports
