WITH {{pregame}}
SELECT game_id, team_id, games_played, wins_before, win_pct FROM pre
