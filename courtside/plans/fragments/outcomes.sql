{{results}},
outcomes AS (
  SELECT game_id, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win,
         home_score - away_score AS point_spread, home_score + away_score AS total_points,
         CASE WHEN abs(home_score - away_score) <= 0 THEN NULL WHEN abs(home_score - away_score) <= 3 THEN 'close'
              WHEN abs(home_score - away_score) <= 7 THEN 'narrow' WHEN abs(home_score - away_score) <= 15 THEN 'comfortable'
              ELSE 'blowout' END AS margin_bucket,
         CASE WHEN home_score + away_score <= 0 THEN NULL WHEN home_score + away_score <= 200 THEN 'low'
              WHEN home_score + away_score <= 220 THEN 'under' WHEN home_score + away_score <= 240 THEN 'over'
              ELSE 'high' END AS total_bucket
  FROM results
)
