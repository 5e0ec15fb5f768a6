WITH f AS (
  SELECT *, try_strptime(regexp_extract(snapshot_file, 'news_([0-9]{8})', 1), '%Y%m%d')::DATE AS d FROM news_articles
)
SELECT snapshot_file, position, article_id, headline, description, published
FROM f WHERE d IS NOT NULL AND isodow(d) = 1 AND d BETWEEN DATE '${start}' AND DATE '${end}'
