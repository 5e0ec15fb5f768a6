WITH {{current}},
g AS (
  SELECT game_id,
         list_filter(event.competitions[1].competitors, lambda x: x.homeAway = 'home')[1].statistics AS hs,
         list_filter(event.competitions[1].competitors, lambda x: x.homeAway = 'away')[1].statistics AS aws
  FROM cur
  WHERE len(event.competitions[1].competitors) = 2
    AND len(list_filter(event.competitions[1].competitors, lambda x: x.homeAway = 'home')) = 1
    AND len(list_filter(event.competitions[1].competitors, lambda x: x.homeAway = 'away')) = 1
),
ok AS (
  SELECT * FROM g
  WHERE (hs IS NULL OR len(list_filter(hs, lambda s: NOT (s.displayValue IS NULL OR regexp_full_match(s.displayValue, '[+-]?[0-9]+([.][0-9]+)?')))) = 0)
    AND (aws IS NULL OR len(list_filter(aws, lambda s: NOT (s.displayValue IS NULL OR regexp_full_match(s.displayValue, '[+-]?[0-9]+([.][0-9]+)?')))) = 0)
)
SELECT game_id,
  coalesce(try_cast(list_filter(hs, lambda s: replace(lower(s.name), ' ', '_') = 'rebounds')[-1].displayValue AS DOUBLE), 0.0) AS home_rebounds,
  coalesce(try_cast(list_filter(aws, lambda s: replace(lower(s.name), ' ', '_') = 'rebounds')[-1].displayValue AS DOUBLE), 0.0) AS away_rebounds,
  coalesce(try_cast(list_filter(hs, lambda s: replace(lower(s.name), ' ', '_') = 'assists')[-1].displayValue AS DOUBLE), 0.0) AS home_assists,
  coalesce(try_cast(list_filter(aws, lambda s: replace(lower(s.name), ' ', '_') = 'assists')[-1].displayValue AS DOUBLE), 0.0) AS away_assists,
  coalesce(try_cast(list_filter(hs, lambda s: replace(lower(s.name), ' ', '_') = 'fieldgoalpct')[-1].displayValue AS DOUBLE), 0.0) AS home_fieldgoalpct,
  coalesce(try_cast(list_filter(aws, lambda s: replace(lower(s.name), ' ', '_') = 'fieldgoalpct')[-1].displayValue AS DOUBLE), 0.0) AS away_fieldgoalpct,
  coalesce(try_cast(list_filter(hs, lambda s: replace(lower(s.name), ' ', '_') = 'freethrowpct')[-1].displayValue AS DOUBLE), 0.0) AS home_freethrowpct,
  coalesce(try_cast(list_filter(aws, lambda s: replace(lower(s.name), ' ', '_') = 'freethrowpct')[-1].displayValue AS DOUBLE), 0.0) AS away_freethrowpct,
  coalesce(try_cast(list_filter(hs, lambda s: replace(lower(s.name), ' ', '_') = 'threepointfieldgoalpct')[-1].displayValue AS DOUBLE), 0.0) AS home_threepointfieldgoalpct,
  coalesce(try_cast(list_filter(aws, lambda s: replace(lower(s.name), ' ', '_') = 'threepointfieldgoalpct')[-1].displayValue AS DOUBLE), 0.0) AS away_threepointfieldgoalpct,
  coalesce(try_cast(list_filter(hs, lambda s: replace(lower(s.name), ' ', '_') = 'threepointpct')[-1].displayValue AS DOUBLE), 0.0) AS home_threepointpct,
  coalesce(try_cast(list_filter(aws, lambda s: replace(lower(s.name), ' ', '_') = 'threepointpct')[-1].displayValue AS DOUBLE), 0.0) AS away_threepointpct
FROM ok
