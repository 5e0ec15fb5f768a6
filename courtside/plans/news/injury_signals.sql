WITH {{injuries}}
SELECT snapshot_file, position, article_id, keywords, severity FROM signals
