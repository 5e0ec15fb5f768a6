WITH {{mentions}}
SELECT snapshot_file, position, article_id, mentioned_teams, len(mentioned_teams)::INTEGER AS num_teams_mentioned FROM ment
