WITH {{pregame}}
SELECT game_id, team_id, recent_wins, recent_games, recent_5_wins, recent_5_games, recent_5_avg_score FROM pre
