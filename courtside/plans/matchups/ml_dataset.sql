WITH {{pregame}}, {{asof}}, {{calendar}},
sides AS (
  SELECT r.*, h.games_played AS home_games_played, a.games_played AS away_games_played,
         h.win_pct AS home_win_pct, a.win_pct AS away_win_pct, h.avg_score AS home_avg_score, a.avg_score AS away_avg_score,
         h.avg_allowed AS home_avg_allowed, a.avg_allowed AS away_avg_allowed, h.avg_margin AS home_avg_margin,
         a.avg_margin AS away_avg_margin, h.recent_wins AS home_recent_wins, a.recent_wins AS away_recent_wins,
         h.recent_5_wins AS home_recent_5_wins, a.recent_5_wins AS away_recent_5_wins,
         h.home_record AS home_home_record, a.away_record AS away_away_record,
         h.days_rest AS home_days_rest, a.days_rest AS away_days_rest
  FROM results r
  JOIN pre h ON h.game_id = r.game_id AND h.is_home
  JOIN pre a ON a.game_id = r.game_id AND NOT a.is_home
)
SELECT s.game_id, s.event_time AS date,
       printf('%d-%02d', year(s.event_time) - CASE WHEN month(s.event_time) <= 7 THEN 1 ELSE 0 END,
              (year(s.event_time) - CASE WHEN month(s.event_time) <= 7 THEN 1 ELSE 0 END + 1) % 100) AS season,
       s.home_team_abbrev, s.away_team_abbrev,
       home_games_played, away_games_played, home_win_pct, away_win_pct, home_win_pct - away_win_pct AS win_pct_diff,
       home_avg_score, away_avg_score, home_avg_score - away_avg_score AS avg_score_diff,
       home_avg_allowed, away_avg_allowed, home_avg_margin, away_avg_margin, home_recent_wins, away_recent_wins,
       home_recent_5_wins, away_recent_5_wins, home_home_record, away_away_record, home_days_rest, away_days_rest,
       home_days_rest - away_days_rest AS rest_advantage, c.month, c.day_of_week, c.is_weekend, c.season_progress,
       c.is_christmas_period, c.is_new_year,
       q.home_sentiment, q.away_sentiment, q.home_sentiment - q.away_sentiment AS sentiment_diff,
       q.home_news_volume, q.away_news_volume,
       home_win_pct + 0.05::DOUBLE * q.home_sentiment AS home_confidence_score,
       away_win_pct + 0.05::DOUBLE * q.away_sentiment AS away_confidence_score,
       s.home_win::INTEGER AS home_win, s.point_differential AS point_spread, s.total_points, s.home_score, s.away_score
FROM sides s JOIN asof_games q USING (game_id) JOIN calendar c USING (game_id)
