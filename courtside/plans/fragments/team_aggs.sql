{{details}}, {{directory}},
dir_ids AS (SELECT DISTINCT team.id AS team_id FROM dir_entries WHERE team.id IS NOT NULL),
cg AS (
  SELECT * FROM det
  WHERE home_score > 0 AND away_score > 0
    AND home_team_id IN (SELECT team_id FROM dir_ids) AND away_team_id IN (SELECT team_id FROM dir_ids)
),
ctg AS (
  SELECT game_id, home_team_id AS team_id, true AS is_home, event_time, home_score AS score, away_score AS allowed,
         (home_score > away_score)::INTEGER AS win, conference_game, h.statistics AS st FROM cg
  UNION ALL
  SELECT game_id, away_team_id, false, event_time, away_score, home_score,
         (away_score > home_score)::INTEGER, conference_game, a.statistics FROM cg
),
ctg2 AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'rebounds')[1].displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'rebounds')[1].displayValue AS DOUBLE) END, 0.0) AS rebounds,
         coalesce(CASE WHEN regexp_full_match(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'assists')[1].displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'assists')[1].displayValue AS DOUBLE) END, 0.0) AS assists,
         coalesce(CASE WHEN regexp_full_match(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'fieldgoalpct')[1].displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'fieldgoalpct')[1].displayValue AS DOUBLE) END, 0.0) AS fg,
         coalesce(CASE WHEN regexp_full_match(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'freethrowpct')[1].displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'freethrowpct')[1].displayValue AS DOUBLE) END, 0.0) AS ft,
         coalesce(CASE WHEN regexp_full_match(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'threepointpct')[1].displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'threepointpct')[1].displayValue AS DOUBLE) END, 0.0) AS tp,
         coalesce(CASE WHEN regexp_full_match(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'threepointfieldgoalpct')[1].displayValue, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(list_filter(st, lambda s: replace(lower(s.name), ' ', '_') = 'threepointfieldgoalpct')[1].displayValue AS DOUBLE) END, 0.0) AS tfg
  FROM ctg
),
ctg3 AS (
  SELECT *, CASE WHEN tp <> 0 THEN tp ELSE tfg END AS three, (rebounds <> 0 OR assists <> 0 OR fg <> 0) AS has_stats
  FROM ctg2
),
tagg AS (
  SELECT team_id, count(*) AS games, sum(win)::BIGINT AS wins,
         count(*) FILTER (WHERE is_home) AS home_games, sum(CASE WHEN is_home THEN win ELSE 0 END)::BIGINT AS home_wins,
         count(*) FILTER (WHERE NOT is_home) AS away_games, sum(CASE WHEN NOT is_home THEN win ELSE 0 END)::BIGINT AS away_wins,
         sum(score)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
         avg(CASE WHEN has_stats THEN rebounds END) AS avg_rebounds,
         avg(CASE WHEN has_stats THEN assists END) AS avg_assists,
         avg(CASE WHEN has_stats THEN fg END) AS avg_fg_percentage,
         avg(CASE WHEN has_stats THEN three END) AS avg_three_point_percentage,
         avg(CASE WHEN has_stats THEN ft END) AS avg_ft_percentage,
         avg(score - allowed) AS avg_margin, stddev_pop(score - allowed) AS consistency,
         count(*) FILTER (WHERE conference_game) AS conference_games,
         sum(CASE WHEN conference_game THEN win ELSE 0 END)::BIGINT AS conference_wins
  FROM ctg3 GROUP BY team_id
),
totals AS (
  SELECT d.team_id, coalesce(games, 0)::BIGINT AS games, coalesce(wins, 0)::BIGINT AS wins,
         (coalesce(games, 0) - coalesce(wins, 0))::BIGINT AS losses,
         coalesce(home_games, 0)::BIGINT AS home_games, coalesce(home_wins, 0)::BIGINT AS home_wins,
         coalesce(away_games, 0)::BIGINT AS away_games, coalesce(away_wins, 0)::BIGINT AS away_wins,
         coalesce(points_for, 0)::BIGINT AS points_for, coalesce(points_against, 0)::BIGINT AS points_against
  FROM dir_ids d LEFT JOIN tagg USING (team_id)
),
rates AS (
  SELECT team_id, games AS games_played,
         CASE WHEN games > 0 THEN wins / games END AS win_percentage,
         CASE WHEN games > 0 THEN home_wins / greatest(1, home_games) END AS home_win_percentage,
         CASE WHEN games > 0 THEN away_wins / greatest(1, away_games) END AS away_win_percentage,
         CASE WHEN games > 0 THEN points_for / games END AS avg_points_for,
         CASE WHEN games > 0 THEN points_against / games END AS avg_points_against,
         CASE WHEN games > 0 THEN (points_for - points_against) / games END AS point_differential,
         CASE WHEN home_games > 0 THEN home_wins / home_games ELSE 0.55 END AS home_court_advantage
  FROM totals
)
