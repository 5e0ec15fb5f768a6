WITH {{current}},
c AS (SELECT game_id, unnest(event.competitions[1].competitors) AS c FROM cur),
s AS (
  SELECT game_id, c.homeAway AS side, c.team.id AS team_id,
         unnest(range(len(c.statistics)))::INTEGER AS ordinal, unnest(c.statistics) AS s
  FROM c
)
SELECT game_id, side, team_id, ordinal, replace(lower(s.name), ' ', '_') AS stat,
       CASE WHEN regexp_full_match(s.displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(s.displayValue AS DOUBLE) END AS value,
       coalesce(s.displayValue, '0') AS raw
FROM s
