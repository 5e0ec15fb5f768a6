WITH {{pregame}}, {{outcomes}},
x AS (
  SELECT o.*, h.games_played AS home_games_played, a.games_played AS away_games_played,
         h.wins_before AS home_wins_before, a.wins_before AS away_wins_before, h.win_pct AS home_win_pct,
         a.win_pct AS away_win_pct, h.avg_score AS home_avg_score, a.avg_score AS away_avg_score,
         h.avg_allowed AS home_avg_allowed, a.avg_allowed AS away_avg_allowed, h.avg_margin AS home_avg_margin,
         a.avg_margin AS away_avg_margin
  FROM outcomes o JOIN pre h ON h.game_id = o.game_id AND h.is_home JOIN pre a ON a.game_id = o.game_id AND NOT a.is_home
),
c AS (
  SELECT 'home_win' AS feature, CASE WHEN stddev_pop(home_win::DOUBLE) > 0 THEN 1.0 END AS correlation FROM x
  UNION ALL SELECT 'point_spread', CASE WHEN stddev_pop(point_spread::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(point_spread::DOUBLE, home_win::DOUBLE) / (stddev_pop(point_spread::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'total_points', CASE WHEN stddev_pop(total_points::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(total_points::DOUBLE, home_win::DOUBLE) / (stddev_pop(total_points::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'home_games_played', CASE WHEN stddev_pop(home_games_played::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(home_games_played::DOUBLE, home_win::DOUBLE) / (stddev_pop(home_games_played::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'away_games_played', CASE WHEN stddev_pop(away_games_played::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(away_games_played::DOUBLE, home_win::DOUBLE) / (stddev_pop(away_games_played::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'home_wins_before', CASE WHEN stddev_pop(home_wins_before::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(home_wins_before::DOUBLE, home_win::DOUBLE) / (stddev_pop(home_wins_before::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'away_wins_before', CASE WHEN stddev_pop(away_wins_before::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(away_wins_before::DOUBLE, home_win::DOUBLE) / (stddev_pop(away_wins_before::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'home_win_pct', CASE WHEN stddev_pop(home_win_pct::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(home_win_pct::DOUBLE, home_win::DOUBLE) / (stddev_pop(home_win_pct::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'away_win_pct', CASE WHEN stddev_pop(away_win_pct::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(away_win_pct::DOUBLE, home_win::DOUBLE) / (stddev_pop(away_win_pct::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'home_avg_score', CASE WHEN stddev_pop(home_avg_score::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(home_avg_score::DOUBLE, home_win::DOUBLE) / (stddev_pop(home_avg_score::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'away_avg_score', CASE WHEN stddev_pop(away_avg_score::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(away_avg_score::DOUBLE, home_win::DOUBLE) / (stddev_pop(away_avg_score::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'home_avg_allowed', CASE WHEN stddev_pop(home_avg_allowed::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(home_avg_allowed::DOUBLE, home_win::DOUBLE) / (stddev_pop(home_avg_allowed::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'away_avg_allowed', CASE WHEN stddev_pop(away_avg_allowed::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(away_avg_allowed::DOUBLE, home_win::DOUBLE) / (stddev_pop(away_avg_allowed::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'home_avg_margin', CASE WHEN stddev_pop(home_avg_margin::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(home_avg_margin::DOUBLE, home_win::DOUBLE) / (stddev_pop(home_avg_margin::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
  UNION ALL SELECT 'away_avg_margin', CASE WHEN stddev_pop(away_avg_margin::DOUBLE) * stddev_pop(home_win::DOUBLE) <> 0 THEN covar_pop(away_avg_margin::DOUBLE, home_win::DOUBLE) / (stddev_pop(away_avg_margin::DOUBLE) * stddev_pop(home_win::DOUBLE)) END FROM x
)
SELECT feature, correlation FROM c WHERE correlation IS NOT NULL
ORDER BY abs(correlation) DESC, feature LIMIT 10
