WITH {{articles}}, {{keywords}}
SELECT a.snapshot_file, a.position, a.article_id, k.team_id
FROM arts a JOIN kw k ON a.league = k.league
WHERE len(list_filter(k.names, lambda w: contains(lower(a.headline), w) OR contains(lower(a.description), w))) > 0
