WITH {{pregame}}
SELECT game_id, team_id, home_record, away_record FROM pre
