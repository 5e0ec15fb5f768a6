WITH {{results}},
p AS (SELECT game_id, row_number() OVER (ORDER BY event_time NULLS FIRST, game_id) - 1 AS pos, count(*) OVER () AS n FROM results),
f AS (SELECT p.*, f.fold, n - (3 - f.fold) * (n // 4) AS start, n // 4 AS t FROM p CROSS JOIN (VALUES (0), (1), (2)) f(fold))
SELECT fold::INTEGER AS fold, game_id, CASE WHEN pos < start THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos < start + t
