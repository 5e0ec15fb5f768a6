WITH a AS (
  SELECT *, try_strptime(regexp_extract(snapshot_file, 'news_([0-9]{8})', 1), '%Y%m%d')::DATE AS day,
         CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?')
              THEN try_cast(regexp_replace(last_modified, 'Z$', '') AS TIMESTAMP) END AS modified
  FROM news_articles
),
seen AS (
  SELECT article_id, count(*) AS appearances, count(DISTINCT snapshot_file) AS snapshots,
         min(day) AS first_seen, max(day) AS last_seen
  FROM a GROUP BY article_id
),
newest AS (
  SELECT article_id, type, headline, description, published FROM a
  QUALIFY row_number() OVER (PARTITION BY article_id
                             ORDER BY modified DESC NULLS LAST, snapshot_file DESC, position DESC) = 1
)
SELECT article_id, appearances, snapshots, first_seen, last_seen, type, headline, description, published
FROM seen JOIN newest USING (article_id)
