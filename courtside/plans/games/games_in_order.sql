WITH {{results}}
SELECT row_number() OVER (ORDER BY event_time NULLS LAST, game_id) AS game_number,
       game_id, event_time, home_team_id, away_team_id, home_score, away_score
FROM results
