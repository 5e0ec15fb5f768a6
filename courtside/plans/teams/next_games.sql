WITH {{team_docs}}
SELECT * FROM nextg
