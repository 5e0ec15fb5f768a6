WITH {{pregame}}
SELECT game_id, team_id, days_rest FROM pre
