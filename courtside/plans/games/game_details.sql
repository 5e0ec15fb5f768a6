WITH {{details}}
SELECT game_id, name, season_year, season_type, status, home_team_id, away_team_id, home_score, away_score,
       home_winner, away_winner, neutral_site, conference_game, venue_id, venue_name, venue_city, venue_state,
       indoor, point_differential, total_points, game_completed
FROM det
