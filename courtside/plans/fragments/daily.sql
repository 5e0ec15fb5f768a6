{{mentions}}, {{polarity}},
scored AS (
  SELECT m.league, m.published_date, m.mentioned_teams, c.combined, c.polarity, c.valence
  FROM ment m JOIN comb c USING (snapshot_file, position)
),
daily0 AS (
  SELECT league, published_date AS date, combined, polarity, valence, unnest(mentioned_teams) AS team_abbr FROM scored
),
daily1 AS (
  SELECT league, team_abbr, date, avg(combined) AS avg_sentiment, count(*) AS news_count,
         coalesce(stddev_samp(combined), 0.0) AS sentiment_std, avg(valence) AS avg_valence, avg(polarity) AS avg_polarity
  FROM daily0 GROUP BY league, team_abbr, date
),
daily AS (
  SELECT *, avg(avg_sentiment) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sentiment_3day,
         avg(avg_sentiment) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sentiment_7day,
         sum(news_count) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS news_volume_3day
  FROM daily1
  WINDOW w AS (PARTITION BY league, team_abbr ORDER BY date NULLS FIRST)
)
