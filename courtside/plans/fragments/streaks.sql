{{team_games}},
num AS (
  SELECT team_id, win, row_number() OVER ord AS rn, count(*) OVER (PARTITION BY team_id) AS n,
         max(CASE WHEN win = 0 THEN rn0 END) OVER (ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_loss
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY event_time NULLS FIRST, game_id) AS rn0 FROM tg)
  WINDOW ord AS (PARTITION BY team_id ORDER BY event_time NULLS FIRST, game_id)
),
streaks AS (
  SELECT team_id,
         arg_max(rn - coalesce(last_loss, 0), rn)::BIGINT AS current_streak,
         max(rn - coalesce(last_loss, 0))::BIGINT AS longest_streak,
         sum(CASE WHEN rn > n - 5 THEN win ELSE 0 END)::BIGINT AS last_5_wins
  FROM num GROUP BY team_id
)
