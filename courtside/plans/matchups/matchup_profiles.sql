WITH {{team_docs}}, {{team_news}},
feat AS (
  SELECT p.team_id, p.conference, p.division, coalesce(n.news_sentiment, 0.0) AS news_sentiment
  FROM profiles p LEFT JOIN team_news n USING (team_id)
),
req AS (SELECT DISTINCT * FROM matchup_requests)
SELECT q.game_id, q.home_team_id, q.away_team_id, h.conference AS home_conference, a.conference AS away_conference,
       h.conference IS NOT DISTINCT FROM a.conference AS same_conference,
       h.division IS NOT DISTINCT FROM a.division AS same_division,
       coalesce(h.news_sentiment, 0.0) - coalesce(a.news_sentiment, 0.0) AS sentiment_differential
FROM req q LEFT JOIN feat h ON h.team_id = q.home_team_id LEFT JOIN feat a ON a.team_id = q.away_team_id
