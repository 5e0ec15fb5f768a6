{{results}},
cal0 AS (
  SELECT game_id, event_time, event_time::DATE AS d,
         make_date(year(event_time::DATE) - CASE WHEN month(event_time::DATE) < 10 THEN 1 ELSE 0 END, 10, 15) AS s0
  FROM results
),
calendar AS (
  SELECT game_id, month(d)::INTEGER AS month, (isodow(d) - 1)::INTEGER AS day_of_week, dayofyear(d)::INTEGER AS day_of_year,
         CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN month(d) = 12 AND day(d) >= 20 THEN 1 ELSE 0 END AS is_christmas_period,
         CASE WHEN month(d) = 1 AND day(d) <= 7 THEN 1 ELSE 0 END AS is_new_year,
         greatest(0.0, least(1.0, (d - s0) / (make_date(year(s0) + 1, 4, 15) - s0)::DOUBLE)) AS season_progress
  FROM cal0
)
