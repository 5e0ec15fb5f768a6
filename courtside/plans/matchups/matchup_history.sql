WITH {{team_games}},
hist AS (SELECT team_id, avg(win) AS hist_win_pct, avg(score) AS hist_avg_for, avg(allowed) AS hist_avg_against
         FROM tg GROUP BY team_id),
req AS (SELECT DISTINCT * FROM matchup_requests)
SELECT q.game_id, h.hist_win_pct AS home_hist_win_pct, h.hist_avg_for AS home_hist_avg_for,
       h.hist_avg_against AS home_hist_avg_against, a.hist_win_pct AS away_hist_win_pct,
       a.hist_avg_for AS away_hist_avg_for, a.hist_avg_against AS away_hist_avg_against
FROM req q LEFT JOIN hist h ON h.team_id = q.home_team_id LEFT JOIN hist a ON a.team_id = q.away_team_id
