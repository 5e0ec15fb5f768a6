WITH {{team_aggs}}
SELECT * FROM rates
