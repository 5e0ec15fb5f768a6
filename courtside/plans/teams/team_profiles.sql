WITH {{team_docs}}
SELECT * FROM profiles
