{{results}},
sc0 AS (
  SELECT game_id, event_time::DATE AS d,
         year(event_time::DATE) - CASE WHEN month(event_time::DATE) <= 7 THEN 1 ELSE 0 END AS sy
  FROM results
),
sc1 AS (
  SELECT game_id, d, printf('%d-%02d', sy, (sy + 1) % 100) AS season FROM sc0
),
season_ctx AS (
  SELECT sc1.game_id, sc1.season,
         CASE WHEN c.season IS NULL THEN 0 ELSE greatest(0, d - c.start_date) END::INTEGER AS days_into_season,
         CASE WHEN c.season IS NULL THEN 0.0
              ELSE coalesce(greatest(0.0, least(1.0, greatest(0, d - c.start_date) / (c.end_date - c.start_date)::DOUBLE)), 0.0) END AS season_progress
  FROM sc1 LEFT JOIN season_calendar c ON sc1.season = c.season
)
