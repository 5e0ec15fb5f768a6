WITH {{polarity}}
SELECT snapshot_file, position, article_id, polarity, subjectivity, matched FROM pol
