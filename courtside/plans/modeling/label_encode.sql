WITH {{time_split}},
codes AS (
  SELECT home_team_abbrev, (row_number() OVER (ORDER BY home_team_abbrev) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT home_team_abbrev FROM splits WHERE split = 'train' AND home_team_abbrev IS NOT NULL)
)
SELECT s.game_id, coalesce(c.code, 0)::INTEGER AS home_abbrev_encoded
FROM splits s LEFT JOIN codes c USING (home_team_abbrev)
