WITH {{results}},
g AS (
  SELECT game_id, event_time, home_team_id, away_team_id, home_win,
         row_number() OVER (ORDER BY event_time, game_id) AS n
  FROM results
  WHERE event_time IS NOT NULL AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
    AND home_team_id <> away_team_id
),
t AS (
  SELECT n, event_time, home_team_id AS team, away_team_id AS opponent, home_win AS win FROM g
  UNION ALL SELECT n, event_time, away_team_id, home_team_id, 1 - home_win FROM g
),
share AS (
  SELECT a.n, a.team, coalesce(avg(b.win), 0) AS share, max(b.event_time)::DATE AS previous
  FROM t a LEFT JOIN t b ON b.team = a.team AND b.n < a.n GROUP BY a.n, a.team
),
strength AS (
  SELECT a.n, a.team, coalesce(avg(s.share), 0) AS strength
  FROM t a LEFT JOIN t b ON b.team = a.team AND b.n < a.n
  LEFT JOIN share s ON s.n = b.n AND s.team = b.opponent GROUP BY a.n, a.team
),
met AS (
  SELECT a.n, count(b.n) AS h2h_games, count(b.n) FILTER (b.win = 1) AS h2h_home_wins
  FROM g a LEFT JOIN t b ON b.team = a.home_team_id AND b.opponent = a.away_team_id AND b.n < a.n GROUP BY a.n
)
SELECT g.game_id, h2h_games, h2h_home_wins, hs.strength AS home_schedule_strength,
       aws.strength AS away_schedule_strength, hs.strength - aws.strength AS strength_of_schedule_diff,
       coalesce(event_time::DATE - h.previous <= 1, false) AS home_back_to_back,
       coalesce(event_time::DATE - a.previous <= 1, false) AS away_back_to_back
FROM g JOIN met USING (n)
JOIN share h ON h.n = g.n AND h.team = home_team_id JOIN share a ON a.n = g.n AND a.team = away_team_id
JOIN strength hs ON hs.n = g.n AND hs.team = home_team_id JOIN strength aws ON aws.n = g.n AND aws.team = away_team_id
