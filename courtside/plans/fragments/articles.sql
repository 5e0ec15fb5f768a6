arts0 AS (
  SELECT snapshot_file, position, article_id, coalesce(headline, '') AS headline,
         coalesce(description, '') AS description,
         try_strptime(regexp_extract(snapshot_file, 'news_([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date,
         CASE WHEN regexp_full_match(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?')
              THEN try_cast(regexp_replace(published, 'Z$', '') AS TIMESTAMP) END AS published_ts,
         split_part(snapshot_file, '/news/', 1) AS league
  FROM news_articles
),
arts AS (
  SELECT *, coalesce(published_ts::DATE, file_date) AS published_date,
         lower(headline || ' ' || description) AS text
  FROM arts0
)
