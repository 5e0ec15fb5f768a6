WITH {{asof}}
SELECT count(*) AS games, count(*) FILTER (WHERE home_sentiment <> 0 OR away_sentiment <> 0) AS covered,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE home_sentiment <> 0 OR away_sentiment <> 0)) / count(*) END AS share
FROM asof_games
