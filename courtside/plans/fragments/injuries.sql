{{articles}}, {{keywords}},
inj AS (
  SELECT *, list_filter([
      {'k': 'out', 's': 'high'}, {'k': 'ruled out', 's': 'high'}, {'k': 'sidelined', 's': 'high'}, {'k': 'surgery', 's': 'high'},
      {'k': 'questionable', 's': 'medium'}, {'k': 'doubtful', 's': 'medium'},
      {'k': 'probable', 's': 'low'}, {'k': 'game-time decision', 's': 'low'},
      {'k': 'injury', 's': 'unknown'}, {'k': 'injured', 's': 'unknown'}, {'k': 'hurt', 's': 'unknown'},
      {'k': 'recovering', 's': 'unknown'}, {'k': 'rehabilitation', 's': 'unknown'}, {'k': 'sprain', 's': 'unknown'},
      {'k': 'strain', 's': 'unknown'}], lambda e: contains(text, e.k)) AS hits
  FROM arts
),
signals AS (
  SELECT *, list_transform(hits, lambda e: e.k) AS keywords, hits[1].s AS severity FROM inj
),
rep_team AS (
  SELECT s.snapshot_file, s.position, arg_min(k.team_id, k.abbreviation) AS team_id
  FROM signals s JOIN kw k ON s.league = k.league
  WHERE len(list_filter(k.names, lambda w: contains(s.text, w))) > 0
  GROUP BY s.snapshot_file, s.position
),
reports AS (
  SELECT s.snapshot_file, s.position, unnest(s.keywords) AS keyword, r.team_id, s.published_date AS report_date,
         s.severity, s.headline
  FROM signals s JOIN rep_team r USING (snapshot_file, position)
)
