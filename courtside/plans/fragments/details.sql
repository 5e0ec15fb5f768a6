{{current}},
d AS (
  SELECT game_id, event, event.competitions[1] AS comp,
         list_filter(event.competitions[1].competitors, lambda x: coalesce(x.homeAway = 'home', false))[-1] AS h,
         list_filter(event.competitions[1].competitors, lambda x: NOT coalesce(x.homeAway = 'home', false))[-1] AS a
  FROM cur
  WHERE len(event.competitions) >= 1
),
s AS (
  SELECT *,
    CASE WHEN h IS NULL THEN NULL WHEN h.score IS NULL OR h.score = '' THEN 0
         WHEN regexp_full_match(h.score, '[+-]?[0-9]+') THEN try_cast(h.score AS INTEGER) END AS home_score,
    CASE WHEN a IS NULL THEN NULL WHEN a.score IS NULL OR a.score = '' THEN 0
         WHEN regexp_full_match(a.score, '[+-]?[0-9]+') THEN try_cast(a.score AS INTEGER) END AS away_score
  FROM d
),
det AS (
  SELECT game_id, event.name AS name, event.season.year::INTEGER AS season_year,
         coalesce(event.season.slug, 'regular') AS season_type, event.status.type.description AS status,
         h.team.id AS home_team_id, a.team.id AS away_team_id, home_score, away_score,
         CASE WHEN h IS NOT NULL THEN coalesce(h.winner, false) END AS home_winner,
         CASE WHEN a IS NOT NULL THEN coalesce(a.winner, false) END AS away_winner,
         coalesce(comp.neutralSite, false) AS neutral_site, coalesce(comp.conferenceCompetition, false) AS conference_game,
         comp.venue.id AS venue_id, comp.venue.fullName AS venue_name, comp.venue.address.city AS venue_city,
         comp.venue.address.state AS venue_state, coalesce(comp.venue.indoor, true) AS indoor,
         abs(home_score - away_score) AS point_differential, home_score + away_score AS total_points,
         coalesce(event.status.type.description = 'Final', false) AS game_completed,
  h, a,
  CASE WHEN regexp_full_match(event.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?')
       THEN try_cast(regexp_replace(event.date, 'Z$', '') AS TIMESTAMP) END AS event_time
  FROM s
)
