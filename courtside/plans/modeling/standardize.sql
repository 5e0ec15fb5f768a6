WITH {{pregame}}, {{time_split}},
x AS (
  SELECT s.game_id, s.split, h.win_pct AS home_win_pct, a.win_pct AS away_win_pct,
         h.avg_score AS home_avg_score, a.avg_score AS away_avg_score
  FROM splits s JOIN pre h ON h.game_id = s.game_id AND h.is_home JOIN pre a ON a.game_id = s.game_id AND NOT a.is_home
),
st AS (
  SELECT avg(home_win_pct) AS m1, CASE WHEN coalesce(stddev_pop(home_win_pct), 0) = 0 THEN 1 ELSE stddev_pop(home_win_pct) END AS s1,
         avg(away_win_pct) AS m2, CASE WHEN coalesce(stddev_pop(away_win_pct), 0) = 0 THEN 1 ELSE stddev_pop(away_win_pct) END AS s2,
         avg(home_avg_score) AS m3, CASE WHEN coalesce(stddev_pop(home_avg_score), 0) = 0 THEN 1 ELSE stddev_pop(home_avg_score) END AS s3,
         avg(away_avg_score) AS m4, CASE WHEN coalesce(stddev_pop(away_avg_score), 0) = 0 THEN 1 ELSE stddev_pop(away_avg_score) END AS s4
  FROM x WHERE split = 'train'
)
SELECT game_id, (home_win_pct - m1) / s1 AS home_win_pct_z, (away_win_pct - m2) / s2 AS away_win_pct_z,
       (home_avg_score - m3) / s3 AS home_avg_score_z, (away_avg_score - m4) / s4 AS away_avg_score_z
FROM x, st
