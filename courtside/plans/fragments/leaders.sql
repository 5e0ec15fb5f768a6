{{current}},
lc AS (
  SELECT game_id, CASE WHEN regexp_full_match(event.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?')
              THEN try_cast(regexp_replace(event.date, 'Z$', '') AS TIMESTAMP) END AS event_time,
         unnest(event.competitions[1].competitors) AS c FROM cur
),
lk AS (
  SELECT game_id, event_time, c.homeAway AS side, c.team.id AS team_id,
         list_filter(c.leaders, lambda l: coalesce(len(l.leaders) > 0, false)) AS cats
  FROM lc
),
lk2 AS (
  SELECT game_id, event_time, side, team_id, list_transform(cats, lambda l: lower(l.name)) AS names,
         unnest(range(len(cats))) AS i, unnest(cats) AS cat
  FROM lk
),
leaders AS (
  SELECT game_id, event_time, side, team_id, lower(cat.name) AS category, cat.leaders[1].value AS value,
         cat.leaders[1].athlete.displayName AS player, cat.leaders[1].athlete.position.abbreviation AS position
  FROM lk2
  WHERE cat.name IS NULL OR list_position(names, lower(cat.name)) = i + 1
),
plt AS (
  SELECT team_id, player,
         count(*) FILTER (WHERE category = 'points') AS games_leading_points,
         coalesce(sum(value) FILTER (WHERE category = 'points'), 0.0) AS total_leading_points,
         count(*) FILTER (WHERE category = 'rebounds') AS games_leading_rebounds,
         coalesce(sum(value) FILTER (WHERE category = 'rebounds'), 0.0) AS total_leading_rebounds,
         count(*) FILTER (WHERE category = 'assists') AS games_leading_assists,
         coalesce(sum(value) FILTER (WHERE category = 'assists'), 0.0) AS total_leading_assists,
         arg_min(position, (event_time, game_id, category)) AS position,
         min((event_time, game_id)) AS first_lead
  FROM leaders GROUP BY team_id, player
)
