{{current}},
res_sided AS (
  SELECT game_id, league_slug, request_date, event,
         event.competitions[1] AS comp,
         list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))[1] AS h,
         list_filter(event.competitions[1].competitors, lambda x: NOT coalesce(x.homeAway = 'home', false))[1] AS a
  FROM cur
  WHERE len(event.competitions[1].competitors) = 2
    AND len(list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))) = 1
),
res_scored AS (
  SELECT *, coalesce(event.status.type.description, 'Unknown') AS status,
         CASE WHEN h.score IS NULL OR h.score = '' THEN 0
              WHEN regexp_full_match(h.score, '[+-]?[0-9]+') THEN try_cast(h.score AS INTEGER) END AS home_score,
         CASE WHEN a.score IS NULL OR a.score = '' THEN 0
              WHEN regexp_full_match(a.score, '[+-]?[0-9]+') THEN try_cast(a.score AS INTEGER) END AS away_score
  FROM res_sided
),
results AS (
  SELECT game_id,
         CASE WHEN regexp_full_match(event.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?')
              THEN try_cast(regexp_replace(event.date, 'Z$', '') AS TIMESTAMP) END AS event_time,
         status, h.team.id AS home_team_id, a.team.id AS away_team_id, home_score, away_score,
         CASE WHEN home_score > away_score THEN 'home' ELSE 'away' END AS winner,
         CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win,
         CASE WHEN home_score > away_score THEN 0 ELSE 1 END AS away_win,
         home_score - away_score AS point_differential,
         home_score + away_score AS total_points,
         coalesce(comp.venue.fullName, '') AS venue,
         coalesce(comp.attendance, 0)::BIGINT AS attendance,
         league_slug, request_date, event.season.year::INTEGER AS season_year,
         coalesce(comp.conferenceCompetition, false) AS conference_game,
         h.team.abbreviation AS home_team_abbrev, a.team.abbreviation AS away_team_abbrev
  FROM res_scored
  WHERE status NOT IN ('Scheduled', 'Postponed', 'Canceled')
    AND home_score IS NOT NULL AND away_score IS NOT NULL
)
