WITH {{keywords}}
SELECT league, team_id, abbreviation, keywords FROM kw
