{{articles}},
toks AS (
  SELECT snapshot_file, position, regexp_extract_all(text, '[\p{L}'']+') AS t FROM arts
),
tk AS (
  SELECT snapshot_file, position, t, unnest(range(len(t))) AS i, unnest(t) AS tok FROM toks
),
tk2 AS (
  SELECT snapshot_file, position, tok, CASE WHEN i = 0 THEN NULL ELSE t[i] END AS prev FROM tk
),
pol_tok AS (
  SELECT tk2.*, w.token AS wt, w.polarity AS wp, w.subjectivity AS ws, w.valence AS wv, m.intensity AS mi
  FROM tk2
  LEFT JOIN sentiment_lexicon w ON w.kind = 'word' AND w.token = tk2.tok
  LEFT JOIN sentiment_lexicon m ON m.kind IN ('degree', 'negator') AND m.token = tk2.prev
),
pol_agg AS (
  SELECT snapshot_file, position,
         avg(CASE WHEN wt IS NOT NULL THEN greatest(-1.0, least(1.0, coalesce(wp, 0.0) * coalesce(mi, 1.0))) END) AS polarity,
         avg(CASE WHEN wt IS NOT NULL THEN coalesce(ws, 0.0) END) AS subjectivity,
         count(wt) AS matched, sum(wv) AS vsum
  FROM pol_tok GROUP BY snapshot_file, position
),
pol AS (
  SELECT a.snapshot_file, a.position, a.article_id, coalesce(p.polarity, 0.0) AS polarity,
         coalesce(p.subjectivity, 0.0) AS subjectivity, coalesce(p.matched, 0)::INTEGER AS matched,
         greatest(-1.0, least(1.0, coalesce(p.vsum, 0.0) / 4.0)) AS valence
  FROM arts a LEFT JOIN pol_agg p USING (snapshot_file, position)
),
comb AS (
  SELECT *, CASE WHEN polarity <> 0 AND valence <> 0 THEN (polarity + valence) / 2.0 ELSE polarity + valence END AS combined
  FROM pol
)
