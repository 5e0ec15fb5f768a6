WITH {{team_aggs}}
SELECT team_id, avg_margin, consistency FROM tagg
