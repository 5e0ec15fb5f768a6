WITH {{team_aggs}}
SELECT * FROM totals
