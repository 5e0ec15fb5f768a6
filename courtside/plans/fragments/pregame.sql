{{team_games}},
pre AS (
  SELECT *,
    count(*) OVER prior AS games_played,
    coalesce(sum(win) OVER prior, 0)::BIGINT AS wins_before,
    coalesce(avg(win) OVER prior, 0.0) AS win_pct,
    coalesce(avg(score) OVER prior, 0.0) AS avg_score,
    coalesce(avg(allowed) OVER prior, 0.0) AS avg_allowed,
    coalesce(avg(margin) OVER prior, 0.0) AS avg_margin,
    coalesce(avg(CASE WHEN is_home THEN win END) OVER prior, 0.0) AS home_record,
    coalesce(avg(CASE WHEN NOT is_home THEN win END) OVER prior, 0.0) AS away_record,
    coalesce(sum(win) OVER last10, 0)::BIGINT AS recent_wins,
    count(*) OVER last10 AS recent_games,
    coalesce(sum(win) OVER last5, 0)::BIGINT AS recent_5_wins,
    count(*) OVER last5 AS recent_5_games,
    coalesce(avg(score) OVER last5, 0.0) AS recent_5_avg_score,
    coalesce(floor((epoch(event_time) - epoch(lag(event_time) OVER ord)) / 86400), 0)::BIGINT AS days_rest
  FROM tg
  WINDOW ord AS (PARTITION BY team_id ORDER BY event_time NULLS FIRST, game_id),
         prior AS (ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         last10 AS (ord ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
         last5 AS (ord ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
