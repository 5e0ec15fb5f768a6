{{results}},
splits AS (
  SELECT *, CASE WHEN event_time <= TIMESTAMP '2023-04-15 00:00:00' THEN 'train'
                 WHEN event_time <= TIMESTAMP '2024-04-15 00:00:00' THEN 'validation' ELSE 'test' END AS split
  FROM results
)
