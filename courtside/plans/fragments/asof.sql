{{team_games}}, {{daily}},
asof_pairs AS (
  SELECT r.game_id, s.side, d.date, d.sentiment_3day, d.news_volume_3day
  FROM results r CROSS JOIN (VALUES ('home'), ('away')) s(side)
  JOIN daily d ON d.league = r.league_slug
              AND d.team_abbr = CASE WHEN s.side = 'home' THEN r.home_team_abbrev ELSE r.away_team_abbrev END
              AND d.date BETWEEN r.event_time::DATE - 7 AND r.event_time::DATE
),
asof_side AS (
  SELECT game_id, side,
         coalesce(arg_max(sentiment_3day, date) FILTER (WHERE sentiment_3day <> 0), 0.0) AS sentiment,
         CASE WHEN count(*) FILTER (WHERE sentiment_3day <> 0) > 0
              THEN arg_max(news_volume_3day, date) FILTER (WHERE sentiment_3day <> 0)
              ELSE arg_min(news_volume_3day, date) END AS volume
  FROM asof_pairs GROUP BY game_id, side
),
asof_games AS (
  SELECT r.game_id, coalesce(h.sentiment, 0.0) AS home_sentiment, coalesce(a.sentiment, 0.0) AS away_sentiment,
         coalesce(h.volume, 0.0) AS home_news_volume, coalesce(a.volume, 0.0) AS away_news_volume
  FROM results r
  LEFT JOIN asof_side h ON h.game_id = r.game_id AND h.side = 'home'
  LEFT JOIN asof_side a ON a.game_id = r.game_id AND a.side = 'away'
)
