{{articles}}, {{keywords}}, {{polarity}},
tn_pairs AS (
  SELECT a.snapshot_file, a.position, k.team_id, a.published_ts
  FROM arts a JOIN kw k ON a.league = k.league
  WHERE len(list_filter(k.names, lambda w: contains(lower(a.headline), w) OR contains(lower(a.description), w))) > 0
),
tn_pp AS (
  SELECT p.team_id, p.published_ts, c.polarity FROM tn_pairs p JOIN pol c USING (snapshot_file, position)
  WHERE p.published_ts IS NULL OR p.published_ts <= TIMESTAMP '${as_of} 00:00:00'
),
tn_per AS (
  SELECT team_id, avg(polarity) AS news_sentiment, count(*) AS news_count,
         avg(CASE WHEN published_ts >= TIMESTAMP '${as_of} 00:00:00' - INTERVAL 7 DAY THEN polarity END) AS recent
  FROM tn_pp GROUP BY team_id
),
team_news AS (
  SELECT t.team_id, coalesce(tn_per.news_sentiment, 0.0) AS news_sentiment,
         coalesce(tn_per.news_count, 0)::BIGINT AS news_count, coalesce(tn_per.recent, 0.0) AS recent_news_sentiment
  FROM (SELECT DISTINCT team_id FROM dir_teams) t LEFT JOIN tn_per USING (team_id)
)
