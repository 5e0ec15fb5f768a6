WITH {{current}},
c AS (SELECT game_id, unnest(event.competitions[1].competitors) AS c FROM cur),
l AS (
  SELECT game_id, c.homeAway AS side, c.team.id AS team_id,
         unnest(range(len(c.linescores)))::INTEGER AS position, unnest(c.linescores) AS l
  FROM c
)
SELECT game_id, side, team_id, position, coalesce(l.period, position + 1)::INTEGER AS period,
       coalesce(l.value, 0.0) AS value
FROM l
