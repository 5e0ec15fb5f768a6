ev AS (
  SELECT file_name, league_slug, request_date, fetched_at,
         unnest(range(len(events)))::INTEGER AS position, unnest(events) AS event
  FROM scoreboard_files
)
