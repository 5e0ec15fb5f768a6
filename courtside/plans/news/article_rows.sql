WITH {{articles}}
SELECT snapshot_file, position, article_id, headline, description, file_date, published_ts, published_date FROM arts
