WITH {{results}}
SELECT game_id, event_time, status, home_team_id, away_team_id, home_score, away_score, winner,
       home_win, away_win, point_differential, total_points, venue, attendance
FROM results
