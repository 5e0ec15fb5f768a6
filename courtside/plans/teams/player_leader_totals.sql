WITH {{leaders}}
SELECT team_id, player, games_leading_points, total_leading_points, games_leading_rebounds, total_leading_rebounds, games_leading_assists, total_leading_assists, position FROM plt
