{{articles}}, {{keywords}},
ment_pairs AS (
  SELECT a.snapshot_file, a.position, k.abbreviation
  FROM arts a JOIN kw k ON a.league = k.league
  WHERE len(list_filter(k.keywords, lambda w: contains(a.text, w))) > 0
),
ment AS (
  SELECT a.*, coalesce(m.teams, []::VARCHAR[]) AS mentioned_teams
  FROM arts a LEFT JOIN (
    SELECT snapshot_file, position, list_sort(list_distinct(list(abbreviation))) AS teams
    FROM ment_pairs GROUP BY snapshot_file, position
  ) m USING (snapshot_file, position)
)
