WITH {{articles}}, {{keywords}}, {{polarity}},
pairs AS (
  SELECT a.snapshot_file, a.position, k.team_id, a.published_ts
  FROM arts a JOIN kw k ON a.league = k.league
  WHERE len(list_filter(k.names, lambda w: contains(lower(a.headline), w) OR contains(lower(a.description), w))) > 0
),
pp AS (
  SELECT p.team_id, p.published_ts, c.polarity FROM pairs p JOIN pol c USING (snapshot_file, position)
  WHERE p.published_ts IS NULL OR p.published_ts <= TIMESTAMP '${as_of} 00:00:00'
),
per AS (
  SELECT team_id, avg(polarity) AS news_sentiment, count(*) AS news_count,
         avg(CASE WHEN published_ts >= TIMESTAMP '${as_of} 00:00:00' - INTERVAL 7 DAY THEN polarity END) AS recent
  FROM pp GROUP BY team_id
),
t AS (SELECT DISTINCT team_id FROM dir_teams)
SELECT t.team_id, coalesce(per.news_sentiment, 0.0) AS news_sentiment, coalesce(per.news_count, 0)::BIGINT AS news_count,
       coalesce(per.recent, 0.0) AS recent_news_sentiment
FROM t LEFT JOIN per USING (team_id)
