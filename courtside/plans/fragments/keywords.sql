{{directory}},
kw AS (
  SELECT league, team_id, abbreviation, display_name,
         list_sort(list_distinct(list_filter([lower(abbreviation), lower(display_name), lower(location), lower(name)],
                                             lambda k: k IS NOT NULL AND k <> ''))) AS keywords,
         list_filter([lower(display_name), lower(abbreviation)], lambda k: k IS NOT NULL AND k <> '') AS names
  FROM dir_teams
)
