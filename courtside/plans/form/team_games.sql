WITH {{team_games}}
SELECT game_id, team_id, opponent_id, event_time, is_home, score, allowed, margin, win FROM tg
