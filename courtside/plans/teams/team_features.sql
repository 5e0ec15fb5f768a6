WITH {{team_docs}}, {{team_news}}
SELECT p.team_id, p.abbreviation, p.conference, p.division, x.next_game_date, x.next_opponent,
       coalesce(n.news_sentiment, 0.0) AS news_sentiment, coalesce(n.news_count, 0)::BIGINT AS news_count,
       coalesce(n.recent_news_sentiment, 0.0) AS recent_news_sentiment
FROM profiles p LEFT JOIN nextg x USING (team_id) LEFT JOIN team_news n USING (team_id)
