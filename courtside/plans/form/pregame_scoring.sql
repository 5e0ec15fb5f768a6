WITH {{pregame}}
SELECT game_id, team_id, avg_score, avg_allowed, avg_margin FROM pre
