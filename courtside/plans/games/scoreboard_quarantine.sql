WITH {{events}}, {{directory}},
ids AS (SELECT DISTINCT team.id AS team_id FROM dir_entries WHERE team.id IS NOT NULL),
docs AS (
  SELECT file_name, fetched_at, NULL::INTEGER AS position, NULL::VARCHAR AS event_id,
         CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt' ELSE 'no_events' END AS reason
  FROM scoreboard_files WHERE events IS NULL
),
chk AS (
  SELECT file_name, fetched_at, position, event.id AS event_id, event.status.type.description AS status,
         event.competitions AS comps, event.competitions[1].competitors AS cs
  FROM ev
),
bad AS (
  SELECT file_name, fetched_at, position, event_id,
    CASE WHEN comps IS NULL OR len(comps) = 0 THEN 'no_competition'
         WHEN cs IS NULL OR len(cs) <> 2 THEN 'competitor_count'
         WHEN len(list_filter(cs, lambda x: x.homeAway = 'home')) <> 1 THEN 'home_side'
         WHEN cs[1].team.id IS NULL OR cs[2].team.id IS NULL
              OR cs[1].team.id NOT IN (SELECT team_id FROM ids)
              OR cs[2].team.id NOT IN (SELECT team_id FROM ids) THEN 'unknown_team'
         WHEN status = 'Final'
              AND len(list_filter(cs, lambda x: NOT coalesce(regexp_full_match(x.score, '[0-9]+'), false))) > 0 THEN 'bad_score'
    END AS reason
  FROM chk
)
SELECT * FROM docs
UNION ALL
SELECT * FROM bad WHERE reason IS NOT NULL
