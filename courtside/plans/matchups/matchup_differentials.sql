WITH {{team_aggs}}, {{streaks}}, {{team_docs}},
card AS (
  SELECT coalesce(r.team_id, s.team_id, p.team_id) AS team_id, r.games_played, r.win_percentage, r.avg_points_for,
         r.avg_points_against, s.current_streak, s.last_5_wins, p.conference
  FROM rates r FULL JOIN streaks s ON s.team_id = r.team_id FULL JOIN profiles p ON p.team_id = coalesce(r.team_id, s.team_id)
),
req AS (SELECT DISTINCT * FROM matchup_requests),
m AS (
  SELECT q.game_id, h.games_played AS hg, a.games_played AS ag, h.win_percentage AS hw, a.win_percentage AS aw,
         h.avg_points_for AS hf, h.avg_points_against AS ha, a.avg_points_for AS af, a.avg_points_against AS aa,
         h.last_5_wins AS h5, a.last_5_wins AS a5, h.current_streak AS hs, a.current_streak AS as_,
         coalesce(h.conference, 'Unknown') AS hc, coalesce(a.conference, 'Unknown') AS ac
  FROM req q LEFT JOIN card h ON h.team_id = q.home_team_id LEFT JOIN card a ON a.team_id = q.away_team_id
)
SELECT game_id,
       CASE WHEN coalesce(hg, 0) > 0 AND coalesce(ag, 0) > 0 THEN hw - aw END AS win_pct_differential,
       CASE WHEN coalesce(hg, 0) > 0 AND coalesce(ag, 0) > 0 THEN hf - aa END AS offensive_differential,
       CASE WHEN coalesce(hg, 0) > 0 AND coalesce(ag, 0) > 0 THEN af - ha END AS defensive_differential,
       CASE WHEN coalesce(hg, 0) > 0 AND coalesce(ag, 0) > 0 THEN (hf + ha) - (af + aa) END AS pace_differential,
       (coalesce(h5, 0) - coalesce(a5, 0))::BIGINT AS recent_form_differential,
       (coalesce(hs, 0) - coalesce(as_, 0))::BIGINT AS streak_differential,
       hc || '_vs_' || ac AS conference_matchup, hc <> ac AS inter_conference
FROM m
