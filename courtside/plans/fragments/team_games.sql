{{results}},
tg AS (
  SELECT game_id, home_team_id AS team_id, away_team_id AS opponent_id, event_time, true AS is_home,
         home_score AS score, away_score AS allowed, home_score - away_score AS margin, home_win AS win,
         league_slug, home_team_abbrev AS abbrev
  FROM results
  UNION ALL
  SELECT game_id, away_team_id, home_team_id, event_time, false, away_score, home_score,
         away_score - home_score, 1 - home_win, league_slug, away_team_abbrev
  FROM results
)
